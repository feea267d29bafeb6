from collections import Counter
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tallywright import cli
from tallywright.attendance.queries import student_roster_clean
from tallywright.plans import loading
from tallywright.plans.queries import attendance_dashboard_export
from tallywright.retail.tables import Retail
from tallywright.sources import csv_fields, csv_records
from tallywright.sources.csv_files import InvalidExtractError, read_extract
from tallywright.sources.files import Folder
from tallywright.sources.raw import MissingSourceError, RawTables
from tallywright.sources.releases import ReleaseLog
from tests.builders import make_df, write_parquet_tables, make_student, values
from tests.clean_delivery import write_extracts

# Synthetic values covering CSV parsing edge cases.
CSV_EDGE_CASE_VALUES = [
    None,
    "",
    " a ",
    "007",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "#",
    "\t",
    "Ñ😀",
]


@pytest.fixture(
    params=[csv_records.MAX_BROADCAST_LINES, 0], ids=["listed", "joined in tasks"]
)
def either_plan(request, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_LINES", request.param)


def load_files(spark, base_dir, files):
    input_dir = base_dir / f"inbox-{len(list(base_dir.iterdir()))}"
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_bytes(content.encode(errors="surrogateescape"))
    return loading.load_extracts(
        spark, "retail", str(input_dir), f"{base_dir}/warehouse"
    )


def published(spark, base_dir):
    return ReleaseLog(spark, f"{base_dir}/warehouse/raw/retail").read_all()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.usefixtures("either_plan")
def test_load_preserves_edge_case_values(spark, tmp_path, line_end):
    fields = [
        "" if text is None else '"' + text.replace('"', '""') + '"'
        for text in CSV_EDGE_CASE_VALUES
    ]
    lines = [
        "\ufeffFirst,Unit Price ($)",
        *(f"{field},{field}" for field in fields * 2),
    ]
    tables = load_files(
        spark, tmp_path, {"Odd [1].CSV": line_end.join(lines), "none.csv": "a,b\n"}
    )
    assert tables["odd__1_"].columns == ["first", "unit_price____", "_load_ts"]
    assert Counter(tuple(row)[:2] for row in tables["odd__1_"].collect()) == {
        (text, text): 2 for text in CSV_EDGE_CASE_VALUES
    }
    report_df = loading.build_load_report("retail", tables).filter("position = 1")
    counts = values(report_df, "table_name", "row_count", "null_count", "empty_count")
    assert counts == [("none", 0, 0, 0), ("odd__1_", 28, 2, 2)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_preserves_quoted_nul_character(spark, tmp_path, line_end):
    tables = load_files(spark, tmp_path, {"a.csv": f'x,y{line_end}"\0","\0"{line_end}'})
    assert values(tables["a"], "x", "y") == [("\0", "\0")]


def test_blank_line_loads_as_null_in_single_column_file(spark, tmp_path):
    tables = load_files(
        spark,
        tmp_path,
        {"a.csv": 'x\n1\n\n""\n \n\n', "b.csv": 'x\n"two\n\nparagraphs"\n\n'},
    )
    assert values(tables["a"], "x") == [None, None, "", " ", "1"]
    assert values(tables["b"], "x") == [None, "two\n\nparagraphs"]


@pytest.mark.usefixtures("either_plan")
def test_load_handles_mixed_line_endings_and_long_multiline_or_repeated_headers(
    spark, tmp_path
):
    files = {
        "mixed.csv": 'x,y\n1,2\r\n3,"4\r"\r\n5,\r\n',
        "long.csv": f'"two\nlines",{"y" * 70_000}\n1,2\n',
        "repeated.csv/1.csv": "x,y\nx,y\n",
        "repeated.csv/2.csv": '"x","y"\r\n1,2',
    }
    tables = load_files(spark, tmp_path, files)
    assert values(tables["mixed"], "x", "y") == [("1", "2"), ("3", "4\r"), ("5", None)]
    assert [len(column) for column in tables["long"].columns] == [9, 70_000, 8]
    assert values(tables["repeated"], "x", "y") == [("1", "2"), ("x", "y")]


def test_rerun_overwrites_tables_with_shared_load_timestamp(spark, tmp_path):
    load_files(spark, tmp_path, {"a.csv": "x,y\n1,1\n", "older.csv": "x,y\n0,0\n"})
    load_files(
        spark,
        tmp_path,
        {
            "a.csv": "x,y\n2,2\n",
            "b.csv/1.csv": "x,y\n3,3\n",
            "b.csv/2.csv": "x,y\n4,4\n",
        },
    )
    tables = published(spark, tmp_path)
    assert values(tables.pop("older"), "x") == ["0"]
    assert {name: values(df, "x") for name, df in tables.items()} == {
        "a": ["2"],
        "b": ["3", "4"],
    }
    assert (
        len({load_ts for df in tables.values() for load_ts in values(df, "_load_ts")})
        == 1
    )


@pytest.mark.parametrize(
    "bad",
    [
        {"b.csv": "x,y\n1\n"},
        {"b.csv": "x,y\n1,2,3\n"},
        {"b.csv": ""},
        {"b.csv": "x,y\n1,2\n\n3,4\n"},
        {"b.csv": "x,y\n1,2\n   \n3,4\n"},
        {"b.csv": 'x,y\n1,"abc\n2,3\n4,5\n'},
        {"b.csv": 'x,y\n1,"a\nb"\n2,"cut in the mid'},
        {"b.csv": 'x,y\n1,5" pipe\n2,7" pipe\n'},
        {"b.csv": 'x,y\n1,"a"b\n'},
        {"b.csv": "x,y\n1,\udcff\n"},
        {"b.csv/1.csv": "x,y\n1,2\n", "b.csv/2.csv": ""},
        {"b.csv": "a b,A_B\n"},
        {"b.csv": "x,\udcff\n1,2\n"},
        {"b.csv": 'x,y\n1,"two\n\udcff"\n'},
        {"b.csv/1.csv": "x,y\n", "b.csv/2.csv": "y,x\n"},
    ],
)
def test_invalid_file_leaves_published_tables_unchanged(spark, tmp_path, bad):
    load_files(spark, tmp_path, {"a.csv": "x,y\n1,1\n"})
    with pytest.raises(InvalidExtractError, match=r"b\.csv"):
        load_files(spark, tmp_path, {"a.csv": "x,y\n2,2\n", **bad})
    assert {
        name: values(df, "x") for name, df in published(spark, tmp_path).items()
    } == {"a": ["1"]}


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "records",
    ['1,5" pipe\n2,plain\n3,7" pipe\n', '1,"two\n\udcff"\n', '1,"two\nlines",3\n'],
)
def test_malformed_multiline_record_error_names_part_file(spark, tmp_path, records):
    with pytest.raises(InvalidExtractError, match=r"b\.csv \(2\.csv\)"):
        load_files(
            spark,
            tmp_path,
            {"b.csv/1.csv": "x,y\n1,2\n", "b.csv/2.csv": f"x,y\n{records}"},
        )


def test_load_rejects_directory_without_csv_files(spark, tmp_path):
    with pytest.raises(InvalidExtractError, match="no CSV"):
        load_files(spark, tmp_path, {"notes.txt": "x"})


@pytest.mark.parametrize(
    "note",
    ['a "b"', 'a\n"b",c\n\nd', "1,2\n" * 600],
    ids=["one line", "a few", "several splits"],
)
def test_single_file_is_split_into_partitions_even_with_multiline_values(
    spark, tmp_path, configure, note
):
    count = 12_000 // (len(note) + 8)
    escaped_note = note.replace('"', '""')
    (tmp_path / "big.csv").write_text(
        "n,note\n" + "".join(f'{n},"{escaped_note}"\n{n},plain\n' for n in range(count))
    )
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    df = read_extract(spark, Folder(spark, str(tmp_path)), "big.csv", ordered=True)
    assert df.rdd.getNumPartitions() > 4
    ordered_rows = [row[1:] for row in values(df, "_load_order", "int(n)", "note")]
    assert ordered_rows == [(n, text) for n in range(count) for text in (note, "plain")]


def test_extract_is_unaffected_by_partition_size_change_between_jobs(
    spark, tmp_path, configure
):
    (tmp_path / "notes.csv").write_text(
        "n,note\n" + "".join(f'{n},"two\nlines"\n' for n in range(300))
    )
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    df = read_extract(spark, Folder(spark, str(tmp_path)), "notes.csv")
    configure({"spark.sql.files.maxPartitionBytes": "1900"})
    assert values(df, "int(n)", "note") == [(n, "two\nlines") for n in range(300)]


def test_extract_is_unaffected_by_file_overwrite_between_jobs(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('n,note\n1,"two\nlines"\n2,plain\n')
    df = read_extract(spark, Folder(spark, str(tmp_path)), "notes.csv")
    (tmp_path / "notes.csv").write_text('n,note\n3,plain\n4,"new\nlines"\n')
    assert values(df, "int(n)", "note") == [(1, "two\nlines"), (2, "plain")]


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(23, 2), (150, 3), (900, 10_000)]
)
@pytest.mark.usefixtures("either_plan")
def test_records_are_preserved_across_split_and_batch_boundaries(
    spark, tmp_path, configure, split_bytes, batch_rows
):
    rng = Random(split_bytes)
    header = ["the\n\nvery first column", "y"] if split_bytes < 100 else ["x", "y"]
    choices = [
        *CSV_EDGE_CASE_VALUES,
        "\n",
        '"\n"',
        "x,y\nx,y\nx,y",
        *["x", "y", "plain"] * 8,
    ]
    parts = [
        [tuple(rng.choices(choices, k=2)) for _ in range(size)] for size in (40, 0, 25)
    ]

    def to_csv_field(text):
        return (
            text
            if text in ("x", "y", "plain")
            else "" if text is None else '"' + text.replace('"', '""') + '"'
        )

    (tmp_path / "a.csv").mkdir()
    for part_index, rows in enumerate(parts):
        lines = [
            ",".join(map(to_csv_field, row)) + rng.choice(["\n", "\r\n"])
            for row in [header, *rows]
        ]
        (tmp_path / "a.csv" / f"{part_index}.csv").write_bytes("".join(lines).encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    loaded_df = read_extract(spark, Folder(spark, str(tmp_path)), "a.csv", ordered=True)
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert [
        row[1:] for row in values(loaded_df, "_load_order", *loaded_df.columns[:2])
    ] == sum(parts, [])


def reference_parse_record(record):
    """Parse a CSV record character by character and return its fields, or None if it is malformed."""
    fields, value, state = [], None, "bare"
    for char in record + ",":
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == ",":
            fields = [*fields, value]
            value = None
            state = "bare"
        elif char == '"' and (value is None or state == "closed"):
            state = "quoted"
            value = "" if value is None else value + char
        elif char == '"' or state == "closed":
            return None
        else:
            value = (value or "") + char
    return None if state == "quoted" else fields


def test_field_parsing_matches_reference_for_all_short_records(spark):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in product('",é\0', repeat=length)
    ]
    records_df = csv_fields.with_fields(
        make_df(spark, "text string", [(text,) for text in texts])
    )
    parsed_df = records_df.selectExpr(
        "text", f"transform(fields, field -> {csv_fields.unquote_field('field')})"
    )
    assert dict(parsed_df.collect()) == {
        text: reference_parse_record(text) for text in texts
    }


@pytest.mark.parametrize(
    "cut", ["\udcc3", "\udce2\udc82", "\udcc0\udc80", "\udced\udca0\udc80"]
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_rejects_truncated_overlong_and_surrogate_utf8_sequences(
    spark, tmp_path, cut, line_end
):
    with pytest.raises(InvalidExtractError, match="UTF-8"):
        load_files(spark, tmp_path, {"a.csv": f"x,y\n1,{cut}{line_end}"})


def test_source_columns_do_not_collide_with_internal_reader_columns(spark, tmp_path):
    columns = ["quoted", "checked", "fields", "part", "text", "record"]
    tables = load_files(
        spark, tmp_path, {"a.csv": ",".join(columns) + '\n1,2,"3,",4,,6\n'}
    )
    assert values(tables["a"], *columns) == [("1", "2", "3,", "4", None, "6")]


def test_load_handles_wide_schema_and_many_escaped_quotes(spark, tmp_path):
    header = ",".join(f"c{n}" for n in range(300))
    row = ",".join(f'"{n},\ufffd"' for n in range(300))
    tables = load_files(
        spark,
        tmp_path,
        {
            "wide.csv": f"{header}\n{row}\n",
            "deep.csv": 'x\n"' + 'a""' * 200_000 + '"\n',
        },
    )
    assert list(tables["wide"].first())[:300] == [f"{n},\ufffd" for n in range(300)]
    assert values(tables["deep"], "x") == ['a"' * 200_000]


def test_load_leaves_no_checkpoint_files(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    load_files(
        spark,
        tmp_path,
        {
            "a.csv": "x,y\n1,2\n",
            "b.csv/1.csv": 'x\n"two\nlines"\n',
            "b.csv/2.csv": "x\nplain\n",
        },
    )
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before
    assert values(published(spark, tmp_path)["b"], "x") == ["plain", "two\nlines"]


def test_load_succeeds_after_get_or_create_reuses_session(spark, tmp_path):
    assert spark.builder.config("spark.executor.memory", "2g").getOrCreate() is spark
    assert values(load_files(spark, tmp_path, {"a.csv": "x\n1\n"})["a"], "x") == ["1"]


def test_file_modified_during_load_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")

    def overwrite_source_file(df):
        (tmp_path / "a.csv").write_text("x\n2\n3\n")
        return df

    with pytest.raises(InvalidExtractError, match="changed"):
        read_extract(
            spark, Folder(spark, str(tmp_path)), "a.csv", shape=overwrite_source_file
        )


def test_price_deduplication_keeps_last_loaded_row_regardless_of_part_size(
    spark, tmp_path
):
    def make_part_csv(price, filler_count):
        return (
            "sku,effective_date,price\n"
            + "8,2025-01-01,5.00\n" * filler_count
            + f"7,2025-01-01,{price}\n"
        )

    files = {
        f"price_book.csv/{n}.csv": make_part_csv(f"{n}.00", count)
        for n, count in ((1, 0), (2, 50), (10, 900))
    }
    files["products.csv"] = (
        "sku,description,category,unit_cost,list_price,auto_part_xref\n7,,,,,\n"
    )
    periods_df = Retail(
        RawTables.from_frames(spark, load_files(spark, tmp_path, files))
    ).price_periods
    assert values(periods_df, "int(sku)", "price") == [(7, 10), (8, 5)]


def test_reference_table_load_casts_types_and_validates_keys(spark, tmp_path):
    write_extracts(
        tmp_path,
        store_xref='S2, Two ,"",01,b,B,602,,,7%',
        accounts="51,Again,,T",
        processors=",Nameless,,",
    )
    for _ in range(2):
        loading.load_reference_tables(
            spark, f"{tmp_path}/reference", f"{tmp_path}/warehouse"
        )
    tables = ReleaseLog(spark, f"{tmp_path}/warehouse/reference").read_all()
    stores_df = loading.flag_shared_codes(tables["store_xref"])
    assert values(
        stores_df, "store_name", "retail_store_no", "sales_tax_rate", "shares_code"
    ) == [
        (" Two ", "01", None, True),
        ("Store", "01", Decimal("0.1"), True),
    ]
    assert values(tables["diagnoses"], "code", "is_influenza") == [
        ("I10", False),
        ("J11.1", True),
    ]
    assert values(tables["key_problems"], "table_name", "key") == [
        ("accounts", "51"),
        ("processors", None),
    ]
    assert not {"card_merchant_id", "sales_tax_rate"} & set(
        tables["store_dimension"].columns
    )


def test_missing_source_error_names_table_or_column(spark, tmp_path):
    (tmp_path / "attendance").mkdir()
    (tmp_path / "attendance" / "students.csv").write_text("student_id,first_name\n")
    raw = loading.open_input(
        spark, str(tmp_path), ["attendance"], f"{tmp_path}/warehouse"
    )
    expected = {
        "students": "grade_level, school_code",
        "attendance_daily": "attendance_daily",
        "school": "schools",
    }
    for name, missing in expected.items():
        with pytest.raises(MissingSourceError, match=missing):
            raw[name]


def test_missing_parquet_column_fails_build_without_publishing(spark, tmp_path):
    input_dir = write_parquet_tables(tmp_path, students=[make_student(1)])
    roster_path = tmp_path / "students.parquet"
    pq.write_table(
        pq.read_table(roster_path).drop_columns("withdrawal_date"), roster_path
    )
    with pytest.raises(MissingSourceError, match="withdrawal_date"):
        RawTables.from_parquet(spark, input_dir)["students"]
    assert (
        cli.main(
            ["build", "attendance", "--input", input_dir, "--output", f"{tmp_path}/out"]
        )
        == 4
    )
    assert not ReleaseLog(spark, f"{tmp_path}/out").locations()


@pytest.mark.parametrize("files", [3, 30])
def test_column_missing_from_middle_part_file_fails_query_and_export(
    spark, tmp_path, files
):
    input_dir = write_parquet_tables(tmp_path, students=[make_student(1)])
    roster_path = tmp_path / "students.parquet"
    table = pq.read_table(roster_path)
    roster_path.unlink()
    roster_path.mkdir()
    for part_index in range(files):
        part = (
            table.drop_columns("enrollment_date") if part_index == files - 2 else table
        )
        pq.write_table(part, roster_path / f"{part_index:02}.parquet")
    with pytest.raises(MissingSourceError, match="enrollment_date"):
        student_roster_clean(spark, input_dir)
    with pytest.raises(MissingSourceError, match="enrollment_date"):
        attendance_dashboard_export(spark, input_dir, f"{tmp_path}/out")
    assert not ReleaseLog(spark, f"{tmp_path}/out").locations()


def test_schema_validation_checks_every_file_and_reports_all_missing_tables_and_columns(
    spark, tmp_path
):
    (tmp_path / "intact").mkdir()
    write_parquet_tables(tmp_path / "intact", students=[make_student(1)])
    dropped = {
        "students": ["student_id", "last_name", "grade_level"],
        "products": ["price_book"],
        "lookups": ["term"],
    }
    for name, columns in dropped.items():
        table = pq.read_table(tmp_path / f"intact/{name}.parquet")
        table_dir = tmp_path / f"{name}.parquet"
        table_dir.mkdir()
        for part_index, part in enumerate(
            [table, table.drop_columns(columns), table.select(table.column_names[::-1])]
        ):
            pq.write_table(part, table_dir / f"{part_index}.parquet")

    RawTables.from_parquet(spark, str(tmp_path)).require(["school"])
    with pytest.raises(MissingSourceError) as exc_info:
        RawTables.from_parquet(spark, str(tmp_path)).require(
            ["students", "price_book", "calendar", "encounters"]
        )
    assert exc_info.value.missing == {
        **dropped,
        "students": ["grade_level", "student_id"],
        "encounters": [],
    }
