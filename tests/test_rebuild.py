"""Output tables: complete, equal to their queries, and replaced as one set."""

import pytest

from fieldrev.catalog import QUERIES
from fieldrev.plans import rebuild


def test_second_run_replaces_all_tables(spark, odd_dir, sf001, tmp_path):
    out = str(tmp_path / "out")
    rebuild.rebuild_all_outputs(spark, odd_dir, out)
    first = {tuple(r) for r in rebuild.rebuild_all_outputs(spark, sf001, out).collect()}
    assert first == {tuple(r) for r in rebuild.rebuild_all_outputs(spark, sf001, out).collect()}
    sources = {"activity_days": "journal_operating_days", "ticket_fact": "ticket_fact_monthly", "ledger_features": "ledger_feature_export"}
    totals = {name: (rows, total) for name, rows, total in first}
    for name, column in rebuild.CONTROL_COLUMNS.items():
        written = rebuild.read_output(spark, out, name).toPandas()
        expected = QUERIES[sources.get(name, name)](spark, sf001).toPandas()
        assert totals[name][0] == len(written) == len(expected)
        if column:
            assert totals[name][1] == pytest.approx(expected[column].sum()) == pytest.approx(written[column].sum())
        else:
            assert totals[name][1] is None and set(written.iloc[:, 0]) == set(expected[written.columns[0]])


def test_a_stopped_run_leaves_the_old_tables(spark, odd_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    rebuild.rebuild_all_outputs(spark, odd_dir, out)
    before = rebuild.last_run(spark, out)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(rebuild, "ledger_features", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        rebuild.rebuild_all_outputs(spark, odd_dir, out)
    assert rebuild.last_run(spark, out) == before and rebuild.read_output(spark, out, "ledger_features").count() > 0
