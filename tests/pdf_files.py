"""Helpers that build small synthetic PDF files for tests."""

from __future__ import annotations

import zlib

FONT_WIDTHS = b"/FirstChar 32 /Widths [%s]" % (b"500 " * 224)
FONT = b"/Subtype /Type1 /Encoding /WinAnsiEncoding " + FONT_WIDTHS


def stream(dict_entries: bytes, body: bytes) -> bytes:
    return b"<<%s /Length %d>>\nstream\n%s\nendstream" % (dict_entries, len(body), body)


def build_pdf(
    *page_contents: bytes,
    font: bytes = FONT,
    extra: bytes = b"",
    resources: bytes = b"",
) -> bytes:
    """Build a PDF with one page per content stream.

    Pages are stored in reverse order, and all but the first page are Flate-compressed.
    ``extra`` is written as object 3, and ``font`` is registered as /F1.
    """
    page_refs = b" ".join(
        b"%d 0 R" % (90 - 2 * page_index) for page_index in range(len(page_contents))
    )
    objects = {
        1: b"<</Type /Catalog /Pages 2 0 R>>",
        2: b"<</MediaBox [0 0 600 800] /Resources <</Font <</F1 5 0 R>> %s>> /Kids [%s]>>"
        % (resources, page_refs),
        3: extra,
        5: b"<<%s>>" % font,
    }
    for page_index, content in enumerate(page_contents):
        dict_entries, body = (
            (b"/Filter /FlateDecode", zlib.compress(content))
            if page_index
            else (b"", content)
        )
        objects[90 - 2 * page_index] = (
            b"<</Type /Page /Parent 2 0 R /Contents [%d 0 R]>>" % (91 - 2 * page_index)
        )
        objects[91 - 2 * page_index] = stream(dict_entries, body)
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % item for item in sorted(objects.items())
    )
    return b"%PDF-1.4\n" + body + b"trailer <</Root 1 0 R>>\n%%EOF"
