"""Text extraction for the subset of PDF (ISO 32000) that report generators use for tables.

Supports unrotated text in simple fonts with explicit widths and WinAnsiEncoding, in uncompressed or Flate-encoded
streams of pages and form XObjects. Any other feature that affects the text is rejected to avoid incorrect output.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass, replace
from typing import NamedTuple

_UNSUPPORTED_FEATURES = {
    b"/Encrypt": "encrypted",
    b"/Type0": "composite_font",
    b"/ObjStm": "packed_objects",
}
_OBJECT_PATTERN = re.compile(
    rb"(?<!\d)(\d+)\s+\d+\s+obj\b(.*?)(?:\bstream\r?\n(.*?)endstream\s*)?endobj", re.S
)
_REFERENCE_PATTERN = rb"(\d+)\s+\d+\s+R"
_FILTER_PATTERN = rb"/\w+Decode\b"
_TOKEN_PATTERN = re.compile(
    rb"""%[^\r\n]*                                                 # a comment, which is left out
       | ( \( (?: [^\\()]++ | \\. | \( (?:\\.|[^\\()])* \) )* \)    # a string, with brackets nested one deep
         | <[0-9A-Fa-f\s]*>                                        # a string in hexadecimal
         | /[^\s/\[<(]*                                            # a name
         | [-+.\d]+                                                # a number
         | [A-Za-z*'"]+                                            # an operator
         | [()] )                                                  # a bracket of a string that nests deeper
    """,
    re.S | re.X,
)
_ESCAPE_PATTERN = re.compile(rb"\\([0-7]{1,3})|\\(\r\n|.)", re.S)
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
# Inline images, replacement text, and parentheses from deeply nested strings.
_UNSUPPORTED_TOKENS = {b"BI", b"/ActualText", b"(", b")"}
_OPERAND_STARTS = frozenset(b"(</+-.0123456789")
_TEXT_STATE_OPERATORS = {
    b"Tc": "spacing",
    b"Tw": "word_spacing",
    b"Tz": "stretch",
    b"TL": "leading",
    b"Ts": "rise",
}
_FONT_SUBTYPES = (b"Type1", b"MMType1", b"TrueType")
# Character codes that are undefined in WinAnsiEncoding.
_UNDEFINED_CHAR_PATTERN = re.compile(rb"[\x00-\x1f\x7f\x81\x8d\x8f\x90\x9d]")
_CHARACTERS = re.compile(b".")
_WORDS_AND_SPACES = re.compile(b" |[^ ]+")
# Maximum gap within a word, as a fraction of the font size, and the tolerance for comparing coordinates.
_WORD_GAP, _ROUNDING = 0.1, 1e-6
# Far above any real page size. Prevents a decompression bomb from exhausting memory.
MAX_STREAM_BYTES = 2**28

Matrix = tuple[float, ...]
# Glyph widths by character code, or the reason the font is unsupported.
Font = dict[int, float] | str
# A page or form XObject: (compressed streams, transformation matrix, fonts, nested forms).
Canvas = tuple[list[bytes], Matrix, dict[bytes, Font], dict[bytes, "Canvas | None"]]
# Contiguous characters drawn by one operation, or a single space: (baseline, left edge, right edge,
# maximum gap for merging into a word, character codes, character midpoints).
_TextRun = tuple[float, float, float, float, bytes, list[float]]
_IDENTITY_MATRIX = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)


class UnsupportedPdfError(ValueError):
    """Raised for a file outside the supported PDF subset. The message is a short reason code."""


class Word(NamedTuple):
    """A word with its left edge, baseline (from the top of the page) and horizontal character midpoints."""

    x: float
    y: float
    text: str
    midpoints: list[float]


@dataclass
class _TextState:
    """Graphics and text state that determines where and how the next character is drawn."""

    placing: Matrix = _IDENTITY_MATRIX
    line: Matrix = _IDENTITY_MATRIX
    cursor: float = 0.0
    font: Font = "unknown_font"
    size: float = 0.0
    spacing: float = 0.0
    word_spacing: float = 0.0
    stretch: float = 100.0
    leading: float = 0.0
    rise: float = 0.0

    def show(self, codes: bytes) -> list[_TextRun]:
        """Lay out ``codes`` as text runs. Fonts are validated only here, so unused ones never cause an error."""
        font = self.font
        size = self.size
        spacing = self.spacing
        cursor = self.cursor
        if isinstance(font, str):
            raise UnsupportedPdfError(font)
        if _UNDEFINED_CHAR_PATTERN.search(codes):
            raise UnsupportedPdfError("unknown_encoding")
        if not font.keys() >= set(codes):
            raise UnsupportedPdfError("unknown_widths")
        x_scale, shear, _, y_scale, x_origin, y = _multiply_matrices(
            self.placing, self.line
        )
        x_scale *= self.stretch / 100
        if shear or min(x_scale, -y_scale, size) <= 0:
            raise UnsupportedPdfError("rotated_content")
        y = round(y + y_scale * self.rise, 3)
        max_gap = _WORD_GAP * size * -y_scale + _ROUNDING
        runs = []
        for segment in (
            _CHARACTERS if spacing * x_scale > max_gap else _WORDS_AND_SPACES
        ).findall(codes):
            left, midpoints = x_origin + x_scale * cursor, []
            for code in segment:
                width = font[code] * size / 1000.0
                midpoints.append(x_origin + x_scale * (cursor + width * 0.5))
                cursor += width + spacing
            runs.append(
                (
                    y,
                    left,
                    x_origin + x_scale * (cursor - spacing),
                    max_gap,
                    segment,
                    midpoints,
                )
            )
            cursor += self.word_spacing * (segment == b" ")
        self.cursor = cursor
        return runs


def pages(content: bytes) -> Iterator[Canvas]:
    """Yield each page in order, with all the resources needed to decode it independently."""
    if not content.startswith(b"%PDF-"):
        raise UnsupportedPdfError("not_a_pdf")
    if b"%%EOF" not in content[-1024:]:
        raise UnsupportedPdfError("damaged")
    # Match objects store only offsets, so streams are not copied until their page is processed.
    objects = {int(obj[1]): obj for obj in _OBJECT_PATTERN.finditer(content)}
    for marker, reason in _UNSUPPORTED_FEATURES.items():
        if marker in content[content.rfind(b"endobj") :] or any(
            marker in obj[2] for obj in objects.values()
        ):
            raise UnsupportedPdfError(reason)

    def resolve_refs(body: bytes, key: bytes) -> list[re.Match]:
        refs = re.findall(key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", body)
        return (
            [
                objects[int(number)]
                for number in re.findall(_REFERENCE_PATTERN, refs[-1])
            ]
            if refs
            else []
        )

    def parse_numbers(body: bytes, key: bytes) -> list[float]:
        inline_match = re.search(key + rb"\s*(\[[^\]]*\]|[-+.\d]+)", body)
        values = [obj[2] for obj in resolve_refs(body, key)] or [
            inline_match[1] if inline_match else b""
        ]
        return [float(number) for number in re.findall(rb"[-+.\d]+", values[0])]

    def get_named_objects(resources: bytes, key: bytes) -> dict[bytes, re.Match]:
        entries = [obj[2] for obj in resolve_refs(resources, key)] + re.findall(
            key + rb"\s*<<(.*?)>>", resources, re.S
        )
        return {
            name: objects[int(n)]
            for name, n in re.findall(
                rb"(/[^\s/]+)\s+" + _REFERENCE_PATTERN, b" ".join(entries)
            )
        }

    def get_resources(body: bytes, inherited: bytes) -> bytes:
        return (
            b" ".join([body, *(r[2] for r in resolve_refs(body, b"/Resources"))])
            if b"/Resources" in body
            else inherited
        )

    def parse_font(body: bytes) -> Font:
        encoding = b" ".join(
            [body, *(obj[2] for obj in resolve_refs(body, b"/Encoding"))]
        )
        if b"".join(re.findall(rb"/Subtype\s*/(\w+)", body)) not in _FONT_SUBTYPES:
            return "unknown_font"
        if (
            b"/WinAnsiEncoding" not in encoding
            or b"/Differences" in encoding
            or b"/ToUnicode" in body
        ):
            return "unknown_encoding"
        first_char = parse_numbers(body, b"/FirstChar")
        return (
            dict(enumerate(parse_numbers(body, b"/Widths"), int(first_char[0])))
            if first_char
            else {}
        )

    def build_canvas(
        streams: list[re.Match], matrix: Matrix, resources: bytes
    ) -> Canvas:
        fonts = {
            name: parse_font(obj[2])
            for name, obj in get_named_objects(resources, b"/Font").items()
        }
        forms = {
            name: parse_form(obj)
            for name, obj in get_named_objects(resources, b"/XObject").items()
        }
        return (
            [
                _get_compressed_stream(obj, parse_numbers(obj[2], b"/Length"))
                for obj in streams
            ],
            matrix,
            fonts,
            forms,
        )

    def parse_form(obj: re.Match) -> Canvas | None:
        matrix = tuple(parse_numbers(obj[2], b"/Matrix")) or _IDENTITY_MATRIX
        return (
            build_canvas([obj], matrix, get_resources(obj[2], b""))
            if b"/Form" in obj[2]
            else None
        )

    def walk_page_tree(
        body: bytes, box: list[float], resources: bytes
    ) -> Iterator[Canvas]:
        box = parse_numbers(body, b"/MediaBox") or box
        resources = get_resources(body, resources)
        if sum(parse_numbers(body, b"/Rotate")) % 360:
            raise UnsupportedPdfError("rotated_content")
        if b"/Kids" not in body:
            unit = sum(parse_numbers(body, b"/UserUnit")) or 1.0
            top_left_transform = (
                unit,
                0.0,
                0.0,
                -unit,
                -unit * min(box[0], box[2]),
                unit * max(box[1], box[3]),
            )
            page_streams.update(contents := resolve_refs(body, b"/Contents"))
            yield build_canvas(contents, top_left_transform, resources)
        for child in resolve_refs(body, b"/Kids"):
            yield from walk_page_tree(child[2], box, resources)

    catalog = resolve_refs(content, b"/Root")[0][2]
    page_streams = set()
    yield from walk_page_tree(resolve_refs(catalog, b"/Pages")[0][2], [], b"")
    # Page streams are validated when decoded. Check the rest here, since any corrupt stream invalidates the file.
    for obj in objects.values():
        if obj not in page_streams and re.findall(_FILTER_PATTERN, obj[2])[:1] == [
            b"/FlateDecode"
        ]:
            _decompress_stream(obj[3] or b"")


def words(page: Canvas) -> list[Word]:
    """Merge the text runs on each baseline into words, splitting at spaces and gaps regardless of drawing order."""
    run_groups = []
    baseline = None
    last_midpoint = 0.0
    word_right = 0.0
    for run in sorted(_extract_text_runs(page, _TextState(), {})):
        y, left, right, max_gap, codes, midpoints = run
        if codes == b" ":
            # A trailing space that only overlaps the next word's first character does not split that word.
            baseline = baseline if y == baseline and left < last_midpoint else None
            continue
        if y == baseline and left - word_right <= max_gap:
            run_groups[-1].append(run)
            word_right = max(word_right, right)
        else:
            run_groups.append([run])
            word_right = right
        baseline, last_midpoint = y, midpoints[-1]
    return list(map(_build_word, run_groups))


def _build_word(runs: list[_TextRun]) -> Word:
    y, left, _, _, codes, midpoints = runs[0]
    if len(runs) > 1:
        codes = b"".join([run[-2] for run in runs])
        midpoints = [midpoint for run in runs for midpoint in run[-1]]
    # cp1252 is a superset of ASCII, and decoding as ASCII avoids a codec lookup.
    return Word(
        round(left, 3),
        y,
        codes.decode("ascii" if codes.isascii() else "cp1252"),
        midpoints,
    )


def _extract_text_runs(
    canvas: Canvas, state: _TextState, parent_fonts: dict[bytes, Font]
) -> list[_TextRun]:
    streams, matrix, fonts, forms = canvas
    fonts = fonts or parent_fonts
    state = replace(state, placing=_multiply_matrices(state.placing, matrix))
    runs, state_stack, operands = [], [], []
    for token in filter(
        None, _TOKEN_PATTERN.findall(b"\n".join(map(_decompress_stream, streams)))
    ):
        if token in _UNSUPPORTED_TOKENS:
            raise UnsupportedPdfError("unknown_content")
        if token[0] in _OPERAND_STARTS:
            operands.append(token)
            continue
        # Cases are evaluated in order, so the text-showing and text-positioning operators come first.
        match token:
            case b"Tj" | b"TJ" | b"ET":
                pass
            case b"Td" | b"TD":
                tx, ty = map(float, operands[-2:])
                state.line, state.cursor = (
                    _multiply_matrices(state.line, (1.0, 0.0, 0.0, 1.0, tx, ty)),
                    0.0,
                )
                state.leading = -ty if token == b"TD" else state.leading
            case b"BT" | b"Tm":
                state.line, state.cursor = (
                    tuple(map(float, operands[-6:]))
                    if token == b"Tm"
                    else _IDENTITY_MATRIX
                ), 0.0
            case b"Tf":
                state.font, state.size = fonts.get(operands[-2], "unknown_font"), float(
                    operands[-1]
                )
            case b"T*" | b"'" | b'"':
                state.line, state.cursor = (
                    _multiply_matrices(
                        state.line, (1.0, 0.0, 0.0, 1.0, 0.0, -state.leading)
                    ),
                    0.0,
                )
                if token == b'"':
                    state.word_spacing, state.spacing = map(float, operands[-3:-1])
            case b"Tc" | b"Tw" | b"Tz" | b"TL" | b"Ts":
                setattr(state, _TEXT_STATE_OPERATORS[token], float(operands[-1]))
            case b"q":
                state_stack.append(copy(state))
            case b"Q":
                state = state_stack.pop()
            case b"cm":
                state.placing = _multiply_matrices(
                    state.placing, tuple(map(float, operands[-6:]))
                )
            case b"Do" if forms[operands[-1]]:
                runs += _extract_text_runs(forms[operands[-1]], state, fonts)
        if token in {b"Tj", b"TJ", b"'", b'"'}:
            for operand in operands if token == b"TJ" else operands[-1:]:
                if operand[0] in b"(<":
                    runs += state.show(_decode_string(operand))
                else:
                    state.cursor -= float(operand) * state.size / 1000
        operands = []
    return runs


def _get_compressed_stream(stream: re.Match, declared_length: list[float]) -> bytes:
    filters = re.findall(_FILTER_PATTERN, stream[2])
    if (
        b"/Filter" in stream[2] and filters != [b"/FlateDecode"]
    ) or b"/Predictor" in stream[2]:
        raise UnsupportedPdfError("unknown_compression")
    # Allow an end-of-line marker (up to two bytes) beyond the declared length.
    if stream[3] is None or not 0 <= len(stream[3]) - declared_length[0] <= 2:
        raise UnsupportedPdfError("damaged")
    return stream[3] if filters else zlib.compress(stream[3], 1)


def _decompress_stream(stream: bytes) -> bytes:
    decompressor = zlib.decompressobj()
    content = decompressor.decompress(stream, MAX_STREAM_BYTES)
    if not decompressor.eof:
        raise UnsupportedPdfError(
            "too_large" if len(content) == MAX_STREAM_BYTES else "damaged"
        )
    return content


def _multiply_matrices(outer: Matrix, inner: Matrix) -> Matrix:
    a, b, c, d, x, y = outer
    (p, r, u), (q, s, v) = inner[0:6:2], inner[1::2]
    return (
        a * p + c * q,
        b * p + d * q,
        a * r + c * s,
        b * r + d * s,
        a * u + c * v + x,
        b * u + d * v + y,
    )


def _decode_string(operand: bytes) -> bytes:
    if operand.startswith(b"("):
        return (
            _ESCAPE_PATTERN.sub(_decode_escape, operand[1:-1])
            if b"\\" in operand
            else operand[1:-1]
        )
    digits = "".join(operand[1:-1].decode().split())
    return bytes.fromhex(digits + "0" * (len(digits) % 2))


def _decode_escape(escape: re.Match) -> bytes:
    return (
        bytes([int(escape[1], 8) % 256])
        if escape[1]
        else _ESCAPE_SEQUENCES.get(escape[2], escape[2])
    )
