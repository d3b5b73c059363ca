"""Helpers for building small synthetic PDF files for tests."""

import zlib

FONT = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
)


def stream(content, compress=False):
    data = zlib.compress(content) if compress else content
    return b"<< /Length %d %s>>\nstream\n%s\nendstream" % (
        len(data),
        b"/Filter /FlateDecode " * compress,
        data,
    )


def assemble_pdf(objects, trailer=b""):
    """Serialize objects into a PDF, numbering them from 1. The first must be the document catalog."""
    data, xref_entries = b"%PDF-1.4\n", b""
    for object_id, body in enumerate(objects, 1):
        xref_entries += b"%010d 00000 n \n" % len(data)
        data += b"%d 0 obj\n%s\nendobj\n" % (object_id, body)
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n%s" % (
        len(objects) + 1,
        xref_entries,
    )
    return (
        data
        + xref_table
        + b"trailer\n<< /Root 1 0 R %s>>\nstartxref\n%d\n%%%%EOF\n"
        % (trailer, len(data))
    )


def build_from_content_streams(*contents, compress=False, font=FONT, trailer=b""):
    """Build a PDF with one page per content stream, storing the page objects in reverse order."""
    page_object_ids = [4 + 2 * i for i in range(len(contents))]
    page_refs = b" ".join(
        b"%d 0 R" % object_id for object_id in reversed(page_object_ids)
    )
    objects = [
        b"<< /Pages 2 0 R >>",
        b"<< /Kids [%s] /Resources << /Font << /F1 3 0 R >> >> >>" % page_refs,
        font,
    ]
    for object_id, content in zip(page_object_ids, reversed(contents)):
        objects += [
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (object_id + 1),
            stream(content, compress),
        ]
    return assemble_pdf(objects, trailer)


def build_from_page_texts(*texts):
    return build_from_content_streams(
        *(b"BT /F1 8 Tf (%s) Tj ET" % text.encode("cp1252") for text in texts)
    )
