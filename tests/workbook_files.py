"""Small workbook files, made up for the tests."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def cell(ref, value, style=0):
    """XML of a cell: numbers as they are, (number,) as a date, "=formula=result" with its stored result, other text inline."""
    if value is None:
        return ""
    if isinstance(value, tuple):
        return f'<c r="{ref}" s="{style or 1}"><v>{value[0]}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if value.startswith("="):
        formula, result = value[1:].split("=")
        return f'<c r="{ref}"><f>{escape(formula)}</f><v>{result}</v></c>'
    if value.startswith("#"):
        return f'<c r="{ref}" t="e"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'


def workbook(sheets, shared="", broken=()):
    """Bytes of a workbook from sheet name -> rows (lists of values, row 1 first); ``broken`` sheets are cut off."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        entries = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
        archive.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{entries}</sheets></workbook>')
        # Part names run against the order of the sheets.
        links = "".join(f'<Relationship Id="r{i}" Target="/xl/worksheets/sheet{len(sheets) - i}.xml"/>' for i in range(1, len(sheets) + 1))
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>'
        )
        archive.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        archive.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        for i, (name, rows) in enumerate(sheets.items(), 1):
            lines = "".join(
                f'<row r="{r}">{"".join(v if str(v).startswith("<c") else cell(f"{chr(64 + c)}{r}", v) for c, v in enumerate(row, 1))}</row>'
                for r, row in enumerate(rows, 1)
            )
            text = f'<worksheet xmlns="{MAIN}"><sheetData>{lines}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{len(sheets) - i}.xml", text[: len(text) // 2] if name in broken else text)
    return out.getvalue()
