"""Test incremental loads with replayed, interrupted, split and overlapping deliveries."""

from __future__ import annotations

import pytest

from payvigil.jobs.deliveries import FeatureStore, UserStore
from payvigil.jobs.late_labels import ToxicityStore
from payvigil.plans.loading import (
    merge_user_delivery,
    propagate_late_labels,
    refresh_features_from_delivery,
)
from payvigil.sources.lines import ATTEMPT_LAYOUT, read_line_files
from payvigil.sources.tables import read_table, read_users_and_attempts
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    index_by_key,
    make_df,
    run_sql,
    stopping_before_commit,
)


def test_user_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    store = UserStore(spark, str(tmp_path))
    with stopping_before_commit("users", "delivery"), pytest.raises(SimulatedCrash):
        merge_user_delivery(spark, awkward_dir, str(tmp_path))
    assert_same_rows(store.users.read(), read_table(spark, awkward_dir, "users"))

    for _ in range(2):
        merged_df = merge_user_delivery(spark, awkward_dir, str(tmp_path))
        assert_same_rows(merged_df, run_sql("merge_user_delivery", awkward_dir))
    assert len(store.users.current()) == 2
    assert store.quarantine.read().count() == len(
        run_sql("load_user_files", awkward_dir)["fault"].drop_null()
    )


def test_feature_refresh_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    store = FeatureStore(*read_users_and_attempts(spark, awkward_dir), str(tmp_path))
    store.initialise()
    initial_features = store.features.read().toArrow()
    with stopping_before_commit("features", "delivery"), pytest.raises(SimulatedCrash):
        refresh_features_from_delivery(spark, awkward_dir, str(tmp_path))
    assert_same_rows(store.features.read(), initial_features)

    for _ in range(2):
        refreshed_df = refresh_features_from_delivery(spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            refreshed_df, run_sql("refresh_features_from_delivery", awkward_dir)
        )
    assert store.quarantine.read().count() == len(
        run_sql("load_attempt_files", awkward_dir)["fault"].drop_null()
    )


def test_overlapping_deliveries_are_deduplicated(spark, awkward_dir, tmp_path):
    users_df, attempts_df = read_users_and_attempts(spark, awkward_dir)
    lines_df = read_table(spark, awkward_dir, "attempt_lines")
    store = FeatureStore(users_df, attempts_df, str(tmp_path))
    store.initialise()
    store.refresh(lines_df.filter("line_id < 200"))
    refreshed_df = store.refresh(lines_df.filter("line_id >= 100"))
    assert_same_rows(
        refreshed_df, run_sql("refresh_features_from_delivery", awkward_dir)
    )


def test_refresh_rewrites_only_payers_and_users_sharing_their_cards(spark, tmp_path):
    users_df = make_df(spark, "users", [{"id_user": id_user} for id_user in (1, 2, 3)])
    attempts_df = make_df(
        spark,
        "attempts",
        [{"tx_id": n, "id_user": n, "card_mask_hash": f"card-{n}"} for n in (1, 2, 3)],
    )
    lines_df = make_df(
        spark,
        "attempt_lines",
        [{"line_id": 1, "file_name": "test.csv", "line": "1,,,,,,,,,,,card-2,"}],
    )
    store = FeatureStore(users_df, attempts_df, str(tmp_path))
    store.initialise()
    features_by_user = index_by_key(store.refresh(lines_df))
    assert [
        (features_by_user[n]["new_attempts"], features_by_user[n]["max_card_n_users"])
        for n in (1, 2, 3)
    ] == [(1, 2), (0, 2), (0, 1)]
    assert index_by_key(spark.read.parquet(store.features.latest())).keys() == {1, 2}


def test_new_file_that_sorts_first_does_not_reingest_old_lines(spark, tmp_path):
    store = FeatureStore(
        make_df(spark, "users", [{"id_user": 1}]),
        make_df(spark, "attempts", []),
        str(tmp_path / "store"),
    )
    store.initialise()
    for split, num_lines, expected_total in (("train", 3, 3), ("test", 1, 4)):
        (tmp_path / f"{split}_transactions.csv").write_text(
            ",".join(ATTEMPT_LAYOUT.fields) + "\n1,,,,,,,,,,,," * num_lines
        )
        assert (
            store.refresh(read_line_files(spark, str(tmp_path), ATTEMPT_LAYOUT).lines)
            .first()
            .new_attempts
            == expected_total
        )


def test_initial_toxicity_uses_stored_links_and_counts_null_cards(
    spark, tmp_path, monkeypatch
):
    users = [
        {"id_user": id_user, "is_fraud": label}
        for id_user, label in {1: 1, 2: None, 3: 0}.items()
    ]
    user_card_pairs = [
        (1, "A"),
        (2, "A"),
        (2, "A"),
        (2, None),
        (2, None),
        (3, "A"),
        (3, None),
        (9, "A"),
    ]
    attempts = [
        {"id_user": id_user, "card_mask_hash": card}
        for id_user, card in user_card_pairs
    ]
    monkeypatch.setattr("payvigil.features.attempts.History.usage", None)
    store = ToxicityStore(spark, str(tmp_path))
    store.initialise(
        make_df(spark, "users", users), make_df(spark, "attempts", attempts)
    )
    assert dict(
        store.features.read().select("id_user", "mean_card_toxicity").collect()
    ) == {1: 0, 2: 0.25, 3: 1}


def test_label_propagates_only_via_shared_card_or_holder_and_can_be_retracted(
    spark, tmp_path
):
    card_details_by_user = {
        1: ("A", "ANN"),
        2: ("A", None),
        3: ("B", "ANN"),
        4: ("B", "BOB"),
    }
    attempts = [
        {"id_user": id_user, "card_mask_hash": card, "card_holder": holder}
        for id_user, (card, holder) in card_details_by_user.items()
    ]
    store = ToxicityStore(spark, str(tmp_path))
    store.initialise(
        make_df(
            spark, "users", [{"id_user": id_user} for id_user in card_details_by_user]
        ),
        make_df(spark, "attempts", attempts),
    )

    def apply_delivery(file_name: str, line: str) -> list[tuple]:
        features_df = store.apply(
            make_df(
                spark,
                "user_lines",
                [{"line_id": 1, "file_name": file_name, "line": line}],
            )
        )
        return (
            features_df.sort("id_user")
            .select("max_card_toxicity", "max_holder_toxicity", "newly_exposed")
            .collect()
        )

    assert apply_delivery("train.csv", "1,,,,,,1") == [
        (0, 0, False),
        (1, 0, True),
        (0, 1, True),
        (0, 0, False),
    ]
    assert index_by_key(spark.read.parquet(store.features.latest())).keys() == {1, 2, 3}
    assert apply_delivery("test.csv", "1,,,,,") == [(0, 0, False)] * 4
