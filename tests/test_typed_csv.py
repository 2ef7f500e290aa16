"""Reading enriched-panel CSV files of unknown types."""

from __future__ import annotations

import datetime as dt

import pytest
from retention.plans import features as FE
from retention.sources import typed_csv

# Made up for the test: each column's values just fit, or just miss, a type.
LINES = '''a,b,c,d,e,f,g,h
1,1,1.5E7,2023-02-28,NA,2023-02-30,9223372036854775807," x "
+2, 2.0 ,-inf,,null,2023-02-28,9223372036854775808,1
none,,3,NaN,,,1,"two
lines"
'''


def test_narrowest_types(spark, tmp_path):
    (tmp_path / "part.csv").write_text(LINES)
    text = typed_csv.read_text(spark, str(tmp_path))
    types = typed_csv.column_types(text, text.columns)
    assert types == {"a": "bigint", "b": "double", "c": "double", "d": "date", "e": None, "f": "string", "g": "string", "h": "string"}
    rows = typed_csv.typed(text, types, as_written=("b",)).collect()
    assert [tuple(r)[:5] for r in rows] == [(1, "1", 1.5e7, dt.date(2023, 2, 28), None), (2, " 2.0 ", float("-inf"), None, None), (None, None, 3.0, None, None)]
    assert [r["h"] for r in rows] == [" x ", "1", "two\nlines"]
