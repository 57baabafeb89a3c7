"""How much large tables move: the plans and layouts that keep a task's share small."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from rows import claim, claims

from rxclaims.operators import label_model, likely_repeats
from rxclaims.operators.analytics import member_profile_conflicts
from rxclaims.operators.violations import with_check_flags
from rxclaims.streaming import jobs


@pytest.fixture
def plan(spark, capsys):
    """The plan of a query as text, as it is for tables too large to broadcast."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)

    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    yield text
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture
def stored(spark, tmp_path):
    """A few claims in a file, as a table is."""
    path = str(tmp_path / "claims")
    rows = [claim(f"C{i:03}", i % 5 + 1, member_id=f"M{i % 40}", pharmacy_id="P", drug_name="D") for i in range(100)]
    claims(spark, *rows).write.parquet(path)
    return spark.read.parquet(path)


def test_repeat_counts_keep_their_state_on_disk(spark, stored, tmp_path):
    before = {name: spark.conf.get(name, None) for name in jobs.STATE_ON_DISK}
    stream = jobs.claims_stream(spark, str(tmp_path / "claims"))
    jobs.run_to_end(jobs.start_duplicate_counts(stream, str(tmp_path / "out"), str(tmp_path / "ck")))
    settings = json.loads((tmp_path / "ck/offsets/0").read_text().splitlines()[1])["conf"]
    assert "RocksDB" in settings["spark.sql.streaming.stateStore.providerClass"]
    assert before == {name: spark.conf.get(name, None) for name in jobs.STATE_ON_DISK}


def test_only_claims_in_company_are_searched_for_slips(spark, monkeypatch):
    saved = []
    keep = likely_repeats._in_company
    monkeypatch.setattr(likely_repeats, "_in_company", lambda rows, keys: saved.append(keep(rows, keys)) or saved[-1])
    alone = [claim(f"A{i}", member_id=f"X{i}", pharmacy_id=f"P{i}", drug_name="D", paid_amount=Decimal(1)) for i in range(50)]
    again = [claim(f"B{i}", i + 1, member_id="M", pharmacy_id="P", drug_name="D", paid_amount=Decimal(1)) for i in range(2)]
    assert {tuple(r) for r in likely_repeats.likely_repeat_claims(claims(spark, *alone, *again)).collect()} == {("B0", "B0"), ("B1", "B0")}
    assert [table.count() for table in saved] == [2, 0]


def test_repeat_flags_move_whole_rows_once(plan, stored):
    text = plan(with_check_flags(stored))
    assert text.count("ReusedExchange") == 1 and "hashpartitioning(_row_id" not in text


def test_profiles_are_counted_before_their_values(plan, stored):
    text = plan(member_profile_conflicts(stored))
    assert text.index("Expand") < text.rindex("Exchange")


def test_training_rows_are_dealt_over_enough_tasks(spark, stored, monkeypatch):
    parts = []
    fit = label_model.DecisionTreeClassifier.fit
    monkeypatch.setattr(label_model.DecisionTreeClassifier, "fit", lambda tree, rows: parts.append(rows.rdd.getNumPartitions()) or fit(tree, rows))
    monkeypatch.setattr(label_model, "ROWS_A_TASK", 4)
    labelled = stored.selectExpr("* except (data_quality_flag)", "if(claim_id < 'C050', 'CLEAN', 'MISSING_NPI') as data_quality_flag")
    label_model.train_label_model(labelled)
    assert parts == [25]
