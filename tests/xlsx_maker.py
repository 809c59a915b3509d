"""Builds small ``.xlsx`` workbooks in memory for tests (no spreadsheet
library needed). Cells: None is omitted, str is text, int/float is a number,
bool is a boolean."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet(rows, strings, shared):
    out = [f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData>']
    for r, row in enumerate(rows, start=1):
        out.append(f'<row r="{r}">')
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, bool):
                out.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                out.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            elif shared:
                if v not in strings:
                    strings.append(v)
                out.append(f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>')
            else:
                out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def make_xlsx(rows, shared: bool = True, first_part: str = "sheet1.xml", other_rows=None) -> bytes:
    """A workbook whose first tab holds ``rows`` in ``xl/worksheets/<first_part>``;
    ``other_rows`` adds a second tab stored in the other part file."""
    strings: list[str] = []
    sheets = [(first_part, rows)]
    if other_rows is not None:
        sheets.append(("sheet1.xml" if first_part != "sheet1.xml" else "sheet2.xml", other_rows))
    parts = {name: _sheet(r, strings, shared) for name, r in sheets}
    # The second tab's part is listed first in the relationships, so only the
    # tab order in the workbook part says which sheet comes first.
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/{name}"/>'
        for i, (name, _) in reversed(list(enumerate(sheets, start=1)))
    )
    tabs = "".join(f'<sheet name="Tab{i}" sheetId="{i}" r:id="rId{i}"/>' for i, _ in enumerate(sheets, start=1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {_NS} {_RNS}><sheets>{tabs}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for name, xml in parts.items():
            z.writestr(f"xl/worksheets/{name}", xml)
        if strings:
            sis = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {_NS}>{sis}</sst>')
    return buf.getvalue()
