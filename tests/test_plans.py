"""Test query plan structure and the CLI commands that list and run queries."""

from __future__ import annotations

import re

import pytest

from payvigil.cli import main, discover_queries
from payvigil.features import matrix
from payvigil.plans import behaviour, scores, screening
from payvigil.sources.scratch import materialize
from payvigil.sources.stored import StoredTable
from tests.support import assert_same_rows, run_sql, settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        behaviour.build_feature_matrix,
        screening.shared_card_watchlist,
        scores.rank_blend_search,
        scores.two_stage_policy,
        scores.compare_score_versions,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_unbounded_aggregates(plan_of, query):
    assert not re.findall(
        r"Python|Pandas|Cartesian|NestedLoop|collect_(?:set|list)|percentile\(",
        plan_of(query),
    )


def test_aggregations_for_non_skewed_users_share_one_attempts_shuffle(
    plan_of, monkeypatch
):
    shuffle_keys = set()

    def materialize_spy(df):
        if "tx_count" in df.columns:
            plan = df._jdf.queryExecution().executedPlan().toString()
            shuffle_keys.update(
                re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
            )
        return materialize(df)

    monkeypatch.setattr(matrix, "materialize", materialize_spy)
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_of(behaviour.build_feature_matrix)))
        == 2
    )
    assert [re.sub(r"#\w+", "", key) for key in shuffle_keys] == ["id_user", "id_user"]


def test_feature_group_prunes_unused_columns(plan_of):
    columns = set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: (.*)", plan_of(behaviour.status_counts))),
        )
    )
    assert columns == {"id_user", "status", "card_mask_hash"}


def test_sequencing_uses_one_shuffle_and_one_sort(plan_of):
    assert re.findall(
        r"\(\d+\) (Exchange|Sort)\b", plan_of(behaviour.sequence_attempts)
    ) == ["Exchange", "Sort"]


def test_unused_window_functions_are_pruned(plan_of):
    assert len(re.findall(r"\(\d+\) Window", plan_of(behaviour.type_transitions))) == 1


def test_label_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(is_fraud\)", plan_of(scores.threshold_sweep)
    )


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(discover_queries())


@pytest.mark.parametrize("name", ["class_balance", "route_users_to_bands"])
def test_cli_writes_query_result(spark, tiny_dir, tmp_path, name):
    assert main(["query", name, tiny_dir, str(tmp_path)], spark) == 0
    assert_same_rows(
        StoredTable(spark, tmp_path / name).read(), run_sql(name, tiny_dir)
    )
