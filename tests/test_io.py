import datetime as dt
import io
import os
import zipfile

from tests.conftest import AS_OF
from tests.lines import raw_lines
from tillroll import runtime
from tillroll.operators.cleaning import CleaningRun, Fence
from tillroll.sources.staging import read_sales_csv, write_sales_csv

OPEN = dict(quantity_fence=Fence("Quantity", 0.0, 1e9, 0.0), price_fence=Fence("UnitPrice", 0.0, 1e9, 0.0))


def test_csv_round_trip_is_exact(spark):
    # Made-up descriptions for the test: separators, quotes, tabs, line breaks, accents, long text.
    texts = ['A, "quoted" one', "tab\tinside", "two\nlines", "CRÈME brûlée", "x" * 3000, "", "  padded  ",
             "\\N", "\\\\N", "\\"]
    raw = raw_lines(spark, [{"Description": t, "StockCode": f"S{i}", "UnitPrice": 0.1 + i / 3} for i, t in enumerate(texts)]
                    + [{"Country": None, "StockCode": "N", "InvoiceNo": None}])
    clean = CleaningRun(raw, AS_OF, **OPEN).clean()
    path = runtime.new_work_dir(spark, "csv") + "/out"
    write_sales_csv(clean, path)
    write_sales_csv(clean, path)
    back = read_sales_csv(spark, path)
    assert back.schema == clean.schema
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def _xlsx(rows, shared=False):
    """A minimal workbook: header row plus rows; strings inline or shared."""
    strings = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            if shared:
                strings.append(v)
                return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    header = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    body = []
    for r_i, values in enumerate([header, *rows], start=1):
        body.append(f'<row r="{r_i}">' + "".join(cell(f"{'ABCDEFGH'[j]}{r_i}", v) for j, v in enumerate(values)) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(body)}</sheetData></worksheet>")
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()
