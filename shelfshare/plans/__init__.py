"""Jobs that compose operators to read named inputs and write outputs."""
