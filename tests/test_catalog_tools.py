"""Feed profiles, recovered rows, people, the word index, report lines and withdrawals."""

import pytest

from reelbase.operators import store
from reelbase.plans import queries, reports, withdrawal
from reelbase.sources.tables import read_table


def test_report_lines_number_every_row(spark, odd, capsys):
    lines = {}
    for row in sorted(queries.report_preview(spark, odd).collect(), key=lambda r: (r.seq, r.pos)):
        lines.setdefault(row.report, []).append((row.pos, row.line))
    active = queries.scan_active_table(spark, odd)
    for name, report in reports.REPORTS:
        rows = ["|".join("null" if v is None else str(v) for v in row) for row in report(active).collect()]
        got = lines.get(name, [])
        assert [pos for pos, _ in got] == list(range(1, len(rows) + 1))
        assert sorted(line for _, line in got) == sorted(rows)
        if name not in ("content_types", "content_by_country", "content_ratings", "standup_by_country", "top_directors_in_country"):
            assert [line for _, line in got] == rows
    printed = capsys.readouterr().out
    assert f"Content ratings\n{lines['content_ratings'][0][1]}\n" in printed


def test_a_stopped_withdrawal_is_finished_by_the_next(spark, odd, monkeypatch):
    tables = store.CatalogTables.in_database(store.create_database(spark, "stopped"))
    store.create_tables(spark, tables, (read_table(spark, odd, "catalog_active"), read_table(spark, odd, "catalog_history")))
    ids = spark.createDataFrame([(r.show_id,) for r in spark.table(tables.active).select("show_id").distinct().limit(5).collect()], "show_id string")
    before = store.stacked_tables(spark, tables).count()

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "drop_partitions", stop)
        with pytest.raises(RuntimeError):
            withdrawal.withdraw_titles(spark, tables, ids)
    for _ in range(2):
        withdrawal.withdraw_titles(spark, tables, ids)
        assert store.stacked_tables(spark, tables).count() == before
        assert spark.table(tables.active).join(ids, "show_id").count() == 0
