"""Exported bytes: BOM, separator, quoting, nulls, arrays and booleans."""

from __future__ import annotations

import glob
import tempfile

from roadspark.sinks.csv import export_table, read_export


def test_export_bytes_and_round_trip(spark):
    out = tempfile.mkdtemp(prefix="export-") + "/t"
    # Made-up row exercising quoting: separator, quote, line break, padding.
    df = spark.createDataFrame(
        [(1, "a;b", ["x", "ø"], True, None, 12345678.5, " pad ", 'q"uote', "line\nbreak")],
        "id long, s string, arr array<string>, b boolean, n string, d double, p string, q string, nl string",
    )
    export_table(df.coalesce(1), out, ["id", "Kontraktsområder", "arr", "b", "n", "d", "p", "q", "nl"])
    files = [f for f in glob.glob(out + "/part-*") if f.endswith(".csv")]
    data = b"".join(open(f, "rb").read() for f in files)
    assert data.startswith(b"\xef\xbb\xbfid;Kontraktsomr\xc3\xa5der;arr;b;n;d;p;q;nl\n")
    line = data.split(b"\n", 1)[1].decode("utf-8")
    assert line.startswith('1;"a;b";"[""x"",""ø""]";true;;12345678.5; pad ;"q""uote";"line\nbreak"')
    rows = read_export(spark, out).collect()
    assert rows[0].header[1] == "Kontraktsområder"
    assert rows[0].fields == ["1", "a;b", '["x","ø"]', "true", "", "12345678.5", " pad ", 'q"uote', "line\nbreak"]
