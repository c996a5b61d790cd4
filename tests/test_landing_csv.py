"""CSV landing files held as physical lines (all made up for the tests)."""

import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators.upsert import DROP
from shoplake.plans.daily import ENTITIES
from shoplake.plans.loading import feed_records
from shoplake.sources import landing_csv as lc

HEADER = "order_id,customer_id,order_date,shipping_address,order_status,payment_method,total_amount"


def lines_df(spark, files):
    rows = []
    for name, text_lines in files.items():
        rows += [(name, i + 1, line) for i, line in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


FILE = "landing/orders/2024-01-02/chunk-1.csv"
LINES = [
    HEADER,
    '1,7,2024-01-01,"a, b",completed,paypal,10.50',
    '2,7,2024-01-01,"say ""hi""",completed,paypal,3',
    '3,7,2024-01-01,"two',
    'lines",completed,paypal,1.00',
    '4,7,2024-01-01,"",completed,\\N,',
    '5,7,2024-01-01,x,completed,paypal,"12,5O"',
    '6,7,2024-01-01,x,completed',
    '7,7,2024-01-01,x,completed,paypal,1.00,EXTRA',
    '8,7,31/12/2024,x,completed,paypal,1.00',
    ',7,2024-01-01,x,completed,paypal,1.234',
    "",
    "",
]


def parsed(spark, lines=LINES):
    return lc.parse_files(lines_df(spark, {FILE: lines}), lc.ORDER_FILES, lc.ORDER_SCHEMA)


def test_quoting_rules(spark):
    kept = {r.order_id: r for r in lc.kept(parsed(spark), lc.ORDER_SCHEMA).collect()}
    assert sorted(kept) == [1, 2, 3, 4]
    assert kept[1].shipping_address == "a, b" and kept[1].total_amount == Decimal("10.50")
    assert kept[2].shipping_address == 'say "hi"'
    assert kept[3].shipping_address == "two\nlines" and kept[3].line_no == 4
    assert kept[4].shipping_address == "" and kept[4].payment_method is None and kept[4].total_amount is None
    assert kept[1].order_date == dt.date(2024, 1, 1)


def test_reject_reasons(spark):
    rej = {r.line_no: r.reason for r in lc.rejected(parsed(spark)).collect()}
    assert rej == {7: "bad_value", 8: "field_count", 9: "field_count", 10: "bad_value", 11: "bad_value"}


def test_kept_plus_rejected_equals_python_csv_records(spark):
    records = [r for r in csv.reader(io.StringIO("\n".join(LINES)))][1:]
    p = parsed(spark)
    assert p.count() == len([r for r in records if r])


def test_records_spanning_blocks(spark, monkeypatch):
    monkeypatch.setattr(lc, "LINES_PER_BLOCK", 3)
    kept = {r.order_id: r for r in lc.kept(parsed(spark), lc.ORDER_SCHEMA).collect()}
    assert kept[3].shipping_address == "two\nlines"
    assert {r.line_no for r in lc.rejected(parsed(spark)).collect()} == {7, 8, 9, 10, 11}


def test_repeated_lines_are_copies(spark):
    df = lines_df(spark, {FILE: LINES})
    p = lc.parse_files(df.unionByName(df), lc.ORDER_FILES, lc.ORDER_SCHEMA)
    assert p.count() == parsed(spark).count()


def test_drop_date_from_path(spark):
    df = spark.createDataFrame([(FILE,)], "f string").select(lc.drop_date_from_path(lc.F.col("f")).alias("d"))
    assert df.first().d == dt.date(2024, 1, 2)


def python_records(lines):
    """Group lines into records by quote balance, as a reader of the joined text would."""
    out, current, start = [], None, None
    for no, line in lines:
        if current is None:
            current, start = line, no
        else:
            current += "\n" + line
        if current.count('"') % 2 == 0:
            out.append((start, current))
            current = None
    if current is not None:
        out.append((start, current))
    return [(n, t) for n, t in out if t != ""]


def python_fields(text):
    fields, i, n = [], 0, len(text)
    while True:
        j = i
        if j < n and text[j] == '"':
            k, buf = j + 1, []
            while k < n:
                if text[k] == '"' and k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    k += 2
                elif text[k] == '"':
                    break
                else:
                    buf.append(text[k])
                    k += 1
            if k < n and (k + 1 == n or text[k + 1] == ","):
                fields.append("".join(buf))
                i = k + 1
                if i == n:
                    return fields
                i += 1
                continue
        end = text.find(",", i)
        raw = text[i:] if end == -1 else text[i:end]
        fields.append(None if raw in ("", "\\N") else raw)
        if end == -1:
            return fields
        i = end + 1


def python_convert(fields, kinds):
    import re

    for f, kind in zip(fields, kinds):
        if f is None or kind == "s":
            continue
        if kind == "i" and not re.fullmatch(r"[+-]?[0-9]+", f):
            return False
        if kind == "d":
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f):
                return False
            try:
                dt.date.fromisoformat(f)
            except ValueError:
                return False
        if kind == "m" and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", f):
            return False
    return True


def test_odd_files_match_a_plain_python_parser(spark, data_root):
    from shoplake.sources.tables import read_csv_lines

    lines = read_csv_lines(spark, f"{data_root}/odd").dropDuplicates(["file_name", "line_no"])
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    expected = {}
    kinds = {"landing/orders/": "iidsssm", "landing/customers/": "issssddss"}
    for name, rows in by_file.items():
        prefix = next(p for p in kinds if name.startswith(p))
        for no, text in python_records(sorted(rows)):
            if no == 1:
                continue
            fields = python_fields(text)
            if len(fields) != len(kinds[prefix]):
                expected[(name, no)] = "field_count"
            elif not python_convert(fields, kinds[prefix]):
                expected[(name, no)] = "bad_value"
            else:
                expected[(name, no)] = None
    got = {}
    for prefix, schema in ((lc.ORDER_FILES, lc.ORDER_SCHEMA), (lc.CUSTOMER_FILES, lc.CUSTOMER_SCHEMA)):
        for r in lc.parse_files(lines, prefix, schema).select("file_name", "line_no", "reason").collect():
            got[(r.file_name, r.line_no)] = r.reason
    assert got == expected


def test_csv_order_load_matches_python_parse_and_replay(spark, data_root):
    from collections import Counter
    from decimal import Decimal

    from shoplake.plans.landing import load_orders_from_csv
    from shoplake.sources.tables import read_csv_lines
    from tests.test_upsert import brute_force

    odd = f"{data_root}/odd"
    lines = read_csv_lines(spark, odd).dropDuplicates(["file_name", "line_no"])
    by_file = {}
    for r in lines.filter(lc.F.col("file_name").startswith(lc.ORDER_FILES)).collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    records = []
    for name, rows in by_file.items():
        drop = dt.date.fromisoformat(name.split("/")[2])
        for no, text in python_records(sorted(rows)):
            if no == 1:
                continue
            f = python_fields(text)
            if len(f) != 7 or not python_convert(f, "iidsssm"):
                continue
            records.append(
                (
                    drop,
                    None if f[0] is None else int(f[0]),
                    None if f[1] is None else int(f[1]),
                    None if f[2] is None else dt.date.fromisoformat(f[2]),
                    f[3],
                    f[4],
                    f[5],
                    None if f[6] is None else Decimal(f[6]).quantize(Decimal("0.01")),
                )
            )
    got = Counter(tuple(r) for r in load_orders_from_csv(spark, odd).collect())
    assert got == brute_force(records)


def test_odd_quotes_read_as_the_csv_module_reads_them(spark, monkeypatch):
    rows = [
        HEADER,
        '1,7,2024-01-01,12" pipe lane,completed,paypal,1.00',
        "2,7,2024-01-01,plain,completed,paypal,1.00",
        '3,7,2024-01-01,"' + "long " * 20_000 + '",completed,paypal,1.00',
        '4,7,2024-01-01,"open, and',
        'a "" quote, then " closed",completed,paypal,1.00',
        '5,7,2024-01-01,"a"b" c,completed,paypal,1.00',
        '6,7,2024-01-01,"",completed,paypal,1.00',
        '7,7,2024-01-01,"never closed,completed,paypal,1.00',
        "8,7,2024-01-01,swallowed,completed,paypal,1.00",
    ]
    expected = [r for r in csv.reader(io.StringIO("\n".join(rows)))][1:]
    for block in (65536, 2):
        monkeypatch.setattr(lc, "LINES_PER_BLOCK", block)
        recs = lc.records(lines_df(spark, {FILE: rows})).filter("not is_header").orderBy("line_no")
        got = [[v or "" for v in r.fields] for r in recs.select(lc.split_fields(recs.raw_record).alias("fields")).collect()]
        assert got == expected


def test_written_files_give_back_every_value(spark, data_root):
    """All feeds, with their quotes, line breaks, empty texts and nulls."""
    for entity in ENTITIES:
        records = feed_records(spark, f"{data_root}/odd", entity).select(DROP, *entity.columns)
        lines = lc.to_landing_lines(records, entity.name, entity.record_schema, DROP, rows_per_file=300)
        parsed = lc.parse_files(lines, f"landing/{entity.name}/", entity.record_schema)
        assert lc.rejected(parsed).count() == 0
        back = lc.kept(parsed, entity.record_schema).withColumn(DROP, lc.drop_date_from_path(F.col("file_name"))).select(DROP, *entity.columns)
        assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0, entity.name


def test_lines_are_shuffled_once_to_make_records(spark):
    recs = lc.records(lines_df(spark, {FILE: ["a,b", '1,"x', 'y"']}))
    assert [r.raw_record for r in recs.orderBy("line_no").collect()] == ["a,b", '1,"x\ny"']
    after_last_shuffle = recs._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[0]
    assert "collect_list" in after_last_shuffle and "Window" in after_last_shuffle
