"""Parse raw landing CSV files held as physical lines.

A file's text is its lines in line order. Fields are comma-separated and may
be enclosed in double quotes; inside quotes, commas and line breaks are data
and a doubled quote is one quote. An unquoted empty field and the unquoted
text ``\\N`` are NULL; a quoted empty field is ''. Nothing is trimmed.

Everything runs as DataFrame operations:

1. A record continues onto the next line while a quoted field is open. A quote
   opens a field only as its first character; anywhere else in unquoted text it
   is plain. Whether a line ends inside quotes is worked out for both ways it
   can begin; these states combine within blocks of lines and then across the
   blocks of a file, so a very large file is never sorted in one task.
2. The lines of each record (one or two) are grouped and joined.
3. Each record is split into fields with one regular expression, unquoted,
   and converted to the fixed schema. Records with the wrong field count or a
   value that does not convert are rejected with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StringType, StructType

from shoplake.schemas import CUSTOMER_FIELDS, ORDER_FIELDS

LINES_PER_BLOCK = 65536

# Text inside quotes, where a doubled quote is one quote. Possessive, so fields of any length match without a stack.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# One field after its leading comma: a quoted field, with any text up to the next
# comma, or unquoted text. Records are matched with a comma prepended, so every
# match consumes at least that comma and an empty first field is never skipped.
FIELD_PATTERN = rf',("{_QUOTED}(?:"[^,]*+)?+|[^,]*+)'
# A line's last field is quoted and stays open, if the line begins outside quotes or inside them.
_WHOLE_FIELDS = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+'
OPEN_FROM_OUTSIDE = rf'^{_WHOLE_FIELDS}"{_QUOTED}\z'
OPEN_FROM_INSIDE = rf'^{_QUOTED}(?:\z|"[^,]*+,{_WHOLE_FIELDS}"{_QUOTED}\z)'

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BOOLEAN_PATTERN = r"^(true|false)\z"

ORDER_FILES = "landing/orders/"
CUSTOMER_FILES = "landing/customers/"


def _running_state(steps: Window, at: str) -> Column:
    """Whether the lines or blocks before this one leave a quoted field open.

    ``fixed`` is the state a step ends in whatever went before, if it has one;
    ``flips`` counts steps that turn the state around. What counts is the last
    fixed state and the flips since.
    """
    before = steps.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.coalesce(F.sum("flips").over(before), F.lit(0))
    last = F.max(F.when(F.col("fixed").isNotNull(), F.struct(at, "fixed", "flips_so_far"))).over(before)
    return F.struct(last["fixed"].alias("fixed"), (flips - F.coalesce(last["flips_so_far"], F.lit(0))).alias("flips"))


def _ends_open(begins_open: Column, state: Column) -> Column:
    """The state after steps summed up as ``state``, given the one before them."""
    return (F.coalesce(state["fixed"], begins_open.cast("int")) + state["flips"]) % 2 == 1


def _with_states(lines: DataFrame, *group: str) -> DataFrame:
    """Add what each line does to an open quote (``fixed``, ``flips``), and the ``state`` summed up over the lines of its group before it."""
    outside, inside = F.col("line").rlike(OPEN_FROM_OUTSIDE).cast("int"), F.col("line").rlike(OPEN_FROM_INSIDE).cast("int")
    lines = lines.withColumn("outside", outside).withColumn("inside", inside)
    lines = lines.withColumn("fixed", F.when(F.col("outside") == F.col("inside"), F.col("outside"))).withColumn("flips", (F.col("outside") > F.col("inside")).cast("int"))
    in_group = Window.partitionBy(*group).orderBy("line_no")
    lines = lines.withColumn("flips_so_far", F.sum("flips").over(in_group.rowsBetween(Window.unboundedPreceding, 0)))
    return lines.withColumn("state", _running_state(in_group, "line_no"))


def _begun_inside_quotes(lines: DataFrame) -> DataFrame:
    """The blocks that begin within a record: file_name, block, ``first_start`` (their first line that starts a record, if any) and ``owner``, the block where the record before it starts.

    Only files with more than one block have any, so only their lines are looked at.
    """
    long_files = lines.filter(F.col("block") > 0).select("file_name").distinct()
    lines = lines.join(F.broadcast(long_files), "file_name", "left_semi")
    lines = lines.repartition("file_name", "block").dropDuplicates(["file_name", "block", "line_no"])
    lines = _with_states(lines, "file_name", "block")
    last_fixed = F.max(F.when(F.col("fixed").isNotNull(), F.struct("line_no", "fixed", "flips_so_far")))
    if_inside = F.min(F.when(~_ends_open(F.lit(True), F.col("state")), F.col("line_no")))
    blocks = lines.groupBy("file_name", "block").agg(last_fixed.alias("last"), F.sum("flips").alias("all"), F.min("line_no").alias("first_line"), if_inside.alias("if_inside"))
    flips = (F.col("all") - F.coalesce("last.flips_so_far", F.lit(0))).alias("flips")
    blocks = blocks.select("file_name", "block", "first_line", "if_inside", F.col("last.fixed").alias("fixed"), flips)
    # A block with a fixed state and flips after it ends in the state these give.
    blocks = blocks.withColumn("fixed", (F.col("fixed") + F.col("flips")) % 2).withColumn("flips", F.when(F.col("fixed").isNull(), F.col("flips")).otherwise(0))
    in_file = Window.partitionBy("file_name").orderBy("block")
    blocks = blocks.withColumn("flips_so_far", F.sum("flips").over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = blocks.withColumn("inside", _ends_open(F.lit(False), _running_state(in_file, "block")))
    blocks = blocks.withColumn("first_start", F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("first_line")))
    starting = F.max(F.when(F.col("first_start").isNotNull(), F.col("block")))
    blocks = blocks.withColumn("owner", starting.over(in_file.rowsBetween(Window.unboundedPreceding, -1)))
    return blocks.filter("inside").select("file_name", "block", "first_start", "owner")


def records(lines: DataFrame) -> DataFrame:
    """Group physical lines into CSV records.

    ``lines`` has file_name, line_no, line (copies of one line allowed). The
    result has file_name, line_no (the record's first line), raw_record and
    is_header; empty records are dropped.

    Lines are shuffled once, by the block where their record starts. So a group
    of lines holds whole records only, and begins outside quotes.
    """
    lines = lines.select("file_name", "line_no", "line", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block"))
    # At most one block in LINES_PER_BLOCK lines begins inside quotes.
    lines = lines.join(F.broadcast(_begun_inside_quotes(lines)), ["file_name", "block"], "left")
    carried = F.col("owner").isNotNull() & (F.col("first_start").isNull() | (F.col("line_no") < F.col("first_start")))
    lines = lines.select("file_name", "line_no", "line", F.when(carried, F.col("owner")).otherwise(F.col("block")).alias("of"))
    lines = lines.repartition("file_name", "of").dropDuplicates(["file_name", "of", "line_no"])
    lines = _with_states(lines, "file_name", "of")
    so_far = Window.partitionBy("file_name", "of").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.when(~_ends_open(F.lit(False), F.col("state")), F.col("line_no"))
    lines = lines.withColumn("record_start", F.max(starts).over(so_far))
    grouped = lines.groupBy("file_name", "of", "record_start").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts")
    )
    recs = grouped.select(
        "file_name",
        F.col("record_start").alias("line_no"),
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("raw_record"),
    )
    return recs.filter(F.col("raw_record") != "").withColumn("is_header", F.col("line_no") == 1)


def split_fields(raw: Column) -> Column:
    """Array of field values: unquoted, doubled quotes undone, NULL for empty or \\N."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(FIELD_PATTERN), 1)

    def decode(t: Column) -> Column:
        inner = F.replace(F.regexp_extract(t, rf'^"({_QUOTED})', 1), F.lit('""'), F.lit('"'))
        after = F.regexp_extract(t, rf'^"{_QUOTED}"([^,]*+)\z', 1)
        return F.when(t.startswith('"'), F.concat(inner, after)).when((t == "") | (t == "\\N"), F.lit(None).cast("string")).otherwise(t)

    return F.transform(tokens, decode)


def _convert(value: Column, dtype) -> tuple[Column, Column]:
    """(converted value, converts?) for one field; NULL converts to NULL."""
    if isinstance(dtype, LongType):
        out = F.when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))
    elif isinstance(dtype, DateType):
        parsed = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")
        out = F.when(value.rlike(DATE_PATTERN) & (F.year(parsed) >= 1), parsed)
    elif isinstance(dtype, DecimalType):
        out = F.when(value.rlike(rf"^[+-]?[0-9]+(\.[0-9]{{1,{dtype.scale}}})?\z"), value.try_cast(dtype))
    elif isinstance(dtype, BooleanType):
        out = F.when(value.rlike(BOOLEAN_PATTERN), value.try_cast(dtype))
    else:
        return value, F.lit(True)
    return out, value.isNull() | out.isNotNull()


def parse(recs: DataFrame, schema: StructType) -> DataFrame:
    """Convert records to ``schema``; adds the typed columns, ``ok`` and ``reason``."""
    fields = split_fields(F.col("raw_record"))
    recs = recs.withColumn("fields", fields)
    n = len(schema.fields)
    right_count = F.size("fields") == n
    typed = []
    converts = F.lit(True)
    for i, f in enumerate(schema.fields):
        value = F.when(right_count, F.get(F.col("fields"), i))
        out, ok = _convert(value, f.dataType)
        typed.append(out.cast(f.dataType).alias(f.name))
        converts = converts & ok
    reason = F.when(~right_count, F.lit("field_count")).when(~converts, F.lit("bad_value"))
    return recs.select("file_name", "line_no", "raw_record", "is_header", *typed, reason.alias("reason"))


ORDER_SCHEMA = StructType(ORDER_FIELDS)
CUSTOMER_SCHEMA = StructType(CUSTOMER_FIELDS)


def parse_files(lines: DataFrame, prefix: str, schema: StructType) -> DataFrame:
    """All non-header records of the files under ``prefix``, parsed, with a reject reason or NULL."""
    mine = lines.filter(F.col("file_name").startswith(prefix))
    return parse(records(mine), schema).filter(~F.col("is_header"))


def kept(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Well-formed records: file_name, line_no and the typed columns."""
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *[f.name for f in schema.fields])


def rejected(parsed: DataFrame) -> DataFrame:
    """Malformed records: file_name, line_no, raw_record, reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "raw_record", "reason")


def drop_date_from_path(file_name: Column) -> Column:
    """The drop date in a landing path: landing/<feed>/<yyyy-MM-dd>/..."""
    return F.to_date(F.regexp_extract(file_name, r"^landing/[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")


def read_landing_files(spark, paths) -> DataFrame:
    """Physical lines of CSV files on storage, in the shape of the csv_lines table.

    Each file is read whole (landing files are bounded chunks) and split into
    numbered lines, so the same record rules apply to files and to the table.
    A trailing line break does not start an extra line.
    """
    files = spark.read.text(paths if isinstance(paths, list) else [paths], wholetext=True)
    text = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    exploded = files.select(F.input_file_name().alias("file_name"), F.posexplode(F.split(text, r"\r?\n", -1)).alias("i", "line"))
    return exploded.select("file_name", (F.col("i") + 1).cast("long").alias("line_no"), "line")


def read_csv(spark, paths, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(well-formed records, rejects) of CSV landing files with a header line."""
    parsed = parse(records(read_landing_files(spark, paths)), schema).filter(~F.col("is_header"))
    return kept(parsed, schema), rejected(parsed)


def to_record(schema: StructType) -> Column:
    """The CSV record of a row: text quoted, NULL as nothing, so that parsing gives back each value exactly."""
    fields = []
    for f in schema.fields:
        quoted = F.concat(F.lit('"'), F.replace(F.col(f.name), F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(quoted if isinstance(f.dataType, StringType) else F.col(f.name).cast("string"), F.lit("")))
    return F.concat_ws(",", *fields)


def to_landing_lines(records: DataFrame, folder: str, schema: StructType, drop: str, rows_per_file: int = 5000) -> DataFrame:
    """The physical lines of landing files that hold ``records``: one folder per value of the date column ``drop``.

    Each drop is dealt into files of about ``rows_per_file`` records, with a
    header each. Values can hold line breaks, so a record can span lines.
    """
    files = records.groupBy(F.col(drop).alias("_of")).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    rows = records.join(F.broadcast(files), F.col(drop) == F.col("_of")).withColumn("record", to_record(schema))
    name = F.concat(F.lit(f"landing/{folder}/"), F.date_format(drop, "yyyy-MM-dd"), F.lit("/feed-"), F.pmod(F.xxhash64("record"), F.col("_files")), F.lit(".csv"))
    rows = rows.select(name.alias("file_name"), "record", F.split("record", "\n", -1).alias("lines"))
    before = Window.partitionBy("file_name").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum(F.size("lines")).over(before), F.lit(0)))
    body = rows.select("file_name", "before", F.posexplode("lines").alias("at", "line")).select("file_name", (F.col("before") + F.col("at") + 2).alias("line_no"), "line")
    header = rows.select("file_name").distinct().select("file_name", F.lit(1).cast("long").alias("line_no"), F.lit(",".join(schema.fieldNames())).alias("line"))
    return header.unionByName(body)
