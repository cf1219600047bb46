"""End-to-end CLI tests, from dump files to query results."""

import json

import pytest

from colophon.cli import main
from tests.odd_catalogue import write_catalogue
from tests.support import record, rows_of

pytestmark = pytest.mark.usefixtures("spark")


def run(*words, **options):
    flags = [
        str(arg)
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", value)
    ]
    main([*words, *flags])


@pytest.fixture
def dump(tmp_path):
    rows = [
        record(title="Harry Potter"),
        record(number_of_pages=301),
        record(publish_date="1901"),
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "dump.json").write_text("\n".join(map(json.dumps, rows)))
    return tmp_path / "landing"


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    catalogue_dir = write_catalogue(tmp_path_factory.mktemp("catalogue"))
    return {path.stem.split("_")[1]: path for path in catalogue_dir.iterdir()} | {
        "catalogue": catalogue_dir
    }


def test_load_then_query_and_compact(spark, dump, table, tmp_path, capsys):
    table_options = {"table": table, "location": tmp_path / "books"}
    run("load", dump=dump, **table_options)
    run("load", "--merge", dump=dump, first_year=1900, **table_options)
    run("answer", "--questions", "1", "5", table=table, output=tmp_path / "answers")
    answers_df = spark.read.parquet(str(tmp_path / "answers"))
    assert rows_of(answers_df) == [(1, "Harry Potter", 100), (5, None, 167)]

    run("sql", "SELECT min(publish_year) AS oldest FROM books", **table_options)
    assert "1901" in capsys.readouterr().out
    run(
        "compact",
        new_table=f"{table}_new",
        new_location=tmp_path / "new",
        **table_options,
    )
    assert str(tmp_path / "new") in capsys.readouterr().out


def test_prints_answers_from_dump_in_order(dump, capsys):
    run("answer", "--questions", "6", "2", dump=dump, first_year=1900)
    labels = [
        line.split("|")[2].strip()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert labels == ["label", "Tides", "1999", "1901"]


@pytest.mark.parametrize("number", ["0", "7", "two"])
def test_rejects_unknown_question(dump, number, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("answer", "--questions", number, dump=dump)
    assert exc_info.value.code == 2
    assert "--questions" in capsys.readouterr().err


def test_reports_missing_input_as_one_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("answer", dump=tmp_path / "mistyped.json")
    (message,) = capsys.readouterr().err.splitlines()
    assert exc_info.value.code == 1
    assert "mistyped.json" in message


def test_ingest_and_quarantine(spark, dump, tmp_path):
    run(
        "ingest",
        landing=dump,
        target=tmp_path / "ingested",
        checkpoint=tmp_path / "checkpoint",
    )
    run("quarantine", dump=dump, into=tmp_path / "split")
    counts = [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("ingested", "split/books", "split/quarantine")
    ]
    assert counts == [2, 2, 1]


def test_scheduled_load_skips_drops_after_run_time(tables, table, tmp_path, capsys):
    table_options = {
        "table": table,
        "location": tmp_path / "books",
        "state": tmp_path / "state",
    }
    run(
        "scheduled-load",
        records=tables["records"],
        drops=tables["drops"],
        run_time="2022-03-30T21:00+02:00",
        **table_options,
    )
    stdout = capsys.readouterr().out
    assert "2022-03-30 08:00" in stdout
    assert "2022-03-30 20:00" not in stdout


@pytest.mark.parametrize(
    ("command", "inputs", "outputs"),
    [
        ("upsert", ["records"], ["target"]),
        ("merge-history", ["records"], ["target"]),
        ("sketch-drops", ["records"], ["target", "checkpoint", "output"]),
        ("audit-lines", ["lines", "drops"], ["into", "output"]),
        ("title-alerts", ["records", "phrases"], ["target", "checkpoint"]),
        ("first-deliveries", ["records"], ["target", "checkpoint"]),
        ("author-counts", ["records"], ["target", "checkpoint", "output"]),
        ("yearly-report", ["records"], ["target", "checkpoint", "output"]),
        ("edit-windows", ["records", "drops"], ["target", "checkpoint", "output"]),
    ],
)
def test_jobs_write_to_given_output_paths(tables, tmp_path, command, inputs, outputs):
    run(
        command,
        **{name: tables[name] for name in inputs},
        **{name: tmp_path / name for name in outputs},
    )
    assert all(
        list((tmp_path / name).rglob("*.parquet"))
        for name in outputs
        if name != "checkpoint"
    )


def test_screened_load_withdraw_and_upkeep_commands(spark, tables, table, tmp_path):
    table_options = {
        "table": table,
        "location": tmp_path / "books",
        "state": tmp_path / "state",
    }
    verdicts_path = tmp_path / "verdicts"
    run(
        "screened-load",
        records=tables["records"],
        holding=tmp_path / "held",
        output=verdicts_path,
        **table_options,
    )
    loaded_counts = dict(
        spark.read.parquet(str(verdicts_path))
        .select("drop_id", "loaded_count")
        .collect()
    )
    run("withdraw", records=tables["records"], drop_ids=2, **table_options)
    run("upkeep", **table_options)
    assert (
        spark.table(table).count()
        == sum(loaded_counts.values()) - loaded_counts[2]
        < sum(loaded_counts.values())
    )
    assert len(list((tmp_path / "books").glob("*.parquet"))) == 1


def test_schema_evolution_and_backfill(spark, dump, tables, table, tmp_path):
    table_options = {"table": table, "location": tmp_path / "books"}
    run("load", dump=dump, **table_options)
    run("widen", fields="publish_date string", **table_options)
    run("load", dump=dump, **table_options)
    dir_options = {"state": tmp_path / "state", "side": tmp_path / "side"}
    limit_args = ("--new-limits", "300", "1950", "2022")
    run(
        "backfill",
        *limit_args,
        records=tables["records"],
        **dir_options,
        **table_options,
    )
    assert rows_of(spark.table(table), "publish_date") == [(None,), ("1999",)]
    assert spark.read.parquet(str(tmp_path / "side")).count() == 2


def test_store_update_and_maintenance(tables, tmp_path, capsys):
    run("update-stores", records=tables["records"], target=tmp_path / "stores")
    assert len(capsys.readouterr().out.splitlines()) == 4
    history_dir = tmp_path / "stores" / "history"
    run(
        "store-upkeep", kind="history", target=history_dir, retired=tmp_path / "retired"
    )
    assert "retired 0 files" in capsys.readouterr().out


def test_summary_and_report(tables, table, tmp_path, capsys):
    run(
        "refresh-summary",
        records=tables["records"],
        dump_name="monday",
        table=table,
        location=tables["books"],
        target=tmp_path,
    )
    assert len(list(tmp_path.glob("snapshots/*.json"))) == 2
    run("report", "top_authors", catalogue=tables["catalogue"], rows=1)
    assert "|A1 " in capsys.readouterr().out
