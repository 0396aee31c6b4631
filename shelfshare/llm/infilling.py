"""Fill-in-the-middle examples (Bavarian et al., "Efficient Training of Language Models to Fill in the Middle").

Each text is split into prefix, middle and suffix, and the middle is moved to the end, so that a
left-to-right model learns to generate it from the context on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    substring_index,
    unhex,
    when,
)

from shelfshare.llm.arrays import lengths_to_offsets
from shelfshare.llm.fenwick import FenwickTree
from shelfshare.llm.frames import make_text_udf, with_struct_fields

UNITS = ("token", "character", "line")
EXAMPLE_SCHEMA = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output binary"
_UNIT, _CODE_POINT = 0, 1
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))


@dataclass(frozen=True)
class InfillingConfig:
    """Split granularity, sampling rates and sentinels for fill-in-the-middle examples."""

    # A ``token`` is a run of ASCII letters or any other single code point. A ``line`` includes its line feed.
    unit: str = "token"
    # The percentage of texts to transform, and the percentage of those that put the suffix first.
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    # Markers inserted before the prefix, suffix and middle, respectively.
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"the unit must be one of {UNITS}, got {self.unit!r}")
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("a percentage must be from 0 to 100")
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                "sentinels must not contain or overlap one another, or a text could not be restored"
            )


def fill_in_middle(
    docs: DataFrame, settings: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n_units``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` for each text.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``. The two split
    points fall on unit boundaries and may coincide, so any segment may be empty. Lengths are in code points, and
    null for the plain form, whose output is the unchanged text. A text that contains a sentinel stays plain.

    The form and split points are derived from the SHA-256 of the seed and ``doc_id``, so they are deterministic
    across duplicate rows and reruns. Null ids and texts are treated as empty, and an empty text stays plain.
    Texts are never truncated. Invalid UTF-8 is preserved; stray continuation bytes count as part of the
    preceding code point.
    """
    digest = unhex(
        sha2(concat_ws("", lit(f"{settings.seed}:"), col("doc_id").cast("string")), 256)
    )
    examples = with_struct_fields(
        docs,
        make_text_udf(partial(_build_examples, settings), EXAMPLE_SCHEMA)(
            "text", digest
        ),
    )
    return examples.withColumn("output", col("output").cast("string"))


def restore_text(
    output: Column, form: Column, settings: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` produced by ``fill_in_middle``."""
    prefix, suffix, middle = settings.sentinels

    def extract_segment(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(output, start_sentinel, -1), end_sentinel, 1
        )

    middle_text = substring_index(output, middle, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_segment(prefix, suffix),
                middle_text,
                extract_segment(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_segment(prefix, middle),
                middle_text,
                extract_segment(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def _build_examples(
    settings: InfillingConfig, texts: list[bytes], draws: pa.Array
) -> pa.Array:
    """Build examples using one Fenwick tree over the concatenated texts, each of which spans a range of its units."""
    offsets = lengths_to_offsets([len(text) for text in texts])
    index = FenwickTree(_mark_boundaries(b"".join(texts), offsets, settings.unit))
    base_ranks = index.before(offsets)
    n_units = np.diff(base_ranks[_UNIT])

    random_ints = (
        np.frombuffer(b"".join(draws.to_pylist()), ">u4")
        .reshape(len(texts), -1)
        .T.astype(np.int64)
    )
    split_ranks = (
        np.sort(random_ints[:2] % (n_units + 1), axis=0) + base_ranks[_UNIT, :-1]
    )
    (starts, start_ranks), (ends, end_ranks) = (
        index.find(_UNIT, ranks) for ranks in split_ranks
    )

    sentinels = [sentinel.encode() for sentinel in settings.sentinels]
    is_ineligible = np.array(
        [not text or any(sentinel in text for sentinel in sentinels) for text in texts]
    )
    is_plain = is_ineligible | (random_ints[2] % 100 >= settings.percent)
    forms = np.select(
        [is_plain, random_ints[3] % 100 < settings.suffix_first_percent],
        ["plain", "spm"],
        "psm",
    ).tolist()
    outputs = map(
        partial(_format_example, *sentinels),
        texts,
        forms,
        starts - offsets[:-1],
        ends - offsets[:-1],
    )
    columns = {
        "n_units": n_units,
        "form": forms,
        "prefix_chars": pa.array(
            start_ranks[_CODE_POINT] - base_ranks[_CODE_POINT, :-1], mask=is_plain
        ),
        "middle_chars": pa.array(
            end_ranks[_CODE_POINT] - start_ranks[_CODE_POINT], mask=is_plain
        ),
        "output": pa.array(outputs, pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()


def _mark_boundaries(data: bytes, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Mark the first byte of each unit and of each code point. The end is also marked, as the last split point."""
    byte_values = np.frombuffer(data, np.uint8)
    marks = np.empty((2, len(data) + 1), bool)
    marks[:, :-1] = byte_values & 0xC0 != 0x80
    if unit == "token":
        is_letter = np.frombuffer(data.translate(_IS_LETTER), bool)
        marks[_UNIT, 1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    elif unit == "line":
        marks[_UNIT, 1:-1] = byte_values[:-1] == ord("\n")
    marks[:, offsets] = True
    return marks


def _format_example(
    prefix: bytes,
    suffix: bytes,
    middle: bytes,
    text: bytes,
    form: str,
    start: int,
    end: int,
) -> bytes:
    if form == "plain":
        return text
    before = [prefix, text[:start]]
    after = [suffix, text[end:]]
    return b"".join(
        [
            *(before + after if form == "psm" else after + before),
            middle,
            text[start:end],
        ]
    )
