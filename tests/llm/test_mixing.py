import random
import re
from collections import Counter
from itertools import cycle

import pytest

from deedmill.llm.mixing import Mixture, mix, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_physical_plan,
    prose,
    count_shuffled_rows,
    unordered,
)

MIXTURE = Mixture((5, 2, 1), total=1.5, max_epochs=2)


def words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(rows: list[tuple], mixture: Mixture) -> dict:
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += words(text)
    sources = sorted(word_counts, key=lambda name: (name is None, name))
    has_named_weights = isinstance(mixture.weights, dict)
    weights = (
        mixture.weights
        if has_named_weights
        else dict(zip(sources, cycle(mixture.weights)))
    )
    fixed_targets = {name: 0 for name in sources if not weights.get(name)}
    while uncapped := [name for name in sources if name not in fixed_targets]:
        remaining_budget = mixture.total * word_counts.total() - sum(
            fixed_targets.values()
        )
        allocations = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        over_cap = [
            name
            for name in uncapped
            if allocations[name] > mixture.max_epochs * word_counts[name]
        ]
        if not over_cap:
            return fixed_targets | allocations
        fixed_targets |= {
            name: mixture.max_epochs * word_counts[name] for name in over_cap
        }
    return fixed_targets


def assert_matches_targets(plan: list, rows: list[tuple], mixture: Mixture) -> None:
    assert len(plan) == len(rows)
    for source, target in compute_expected_targets(rows, mixture).items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5 + 1e-6
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) - min(epochs) <= 1 and max(epochs) <= mixture.max_epochs
        assert sum(not float(epoch).is_integer() for epoch in epochs) <= 1


def corpus() -> list[tuple]:
    rng = random.Random(4)
    sources = ["hot"] * 5 + ["Z", "a", "b", "b", "c", "é", "😀", "￿", None]
    return [
        (n, prose(rng, rng.randrange(60)), "en", rng.choice(sources))
        for n in range(900)
    ]


@pytest.mark.parametrize(
    "mixture",
    [
        MIXTURE,
        Mixture((1,), total=0.3),
        Mixture((3, 1), total=9, max_epochs=3),
        Mixture({"hot": 1, "a": 10, None: 2, "b": 0, "absent": 5}),
    ],
)
def test_samples_each_source_to_its_target(spark, mixture):
    assert_matches_targets(
        plan_mix(documents(spark, corpus()), mixture).collect(), corpus(), mixture
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    plan_df = plan_mix(documents(spark, corpus()), MIXTURE)
    assert "Python" not in get_physical_plan(plan_df)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "31")
    assert unordered(plan_df) == unordered(
        plan_mix(documents(other_session, corpus()[::-1]), MIXTURE)
    )
    reseeded_mixture = Mixture((5, 2, 1), total=1.5, max_epochs=2, seed=1)
    assert unordered(plan_df) != unordered(
        plan_mix(documents(spark, corpus()), reseeded_mixture)
    )


def test_mixed_word_counts_match_plan(spark, no_broadcasts):
    docs_df = documents(spark, corpus())
    original_texts = {doc_id: text for doc_id, text, *_ in corpus()}
    word_counts = Counter()
    for row in mix(docs_df, MIXTURE).collect():
        assert original_texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += words(row.text)
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in plan_mix(docs_df, MIXTURE).collect()}
    )


def test_shuffles_only_documents_near_budget_cutoff(spark, small_broadcasts):
    mixture = Mixture(
        {"hot": 2, "a": 10, None: 2, "b": 0, "c": 0.5}, total=0.8, max_epochs=3
    )
    mixed_df = mix(documents(spark, corpus()), mixture)
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += words(row.text)
    for source, target in compute_expected_targets(corpus(), mixture).items():
        assert abs(word_counts[source] - target) <= 0.5 + 1e-6
    assert 0 < count_shuffled_rows(mixed_df) < len(corpus()) / 20


def test_handles_edge_case_rows(odd_docs):
    plan = plan_mix(odd_docs, MIXTURE).collect()
    assert_matches_targets(plan, EDGE_CASE_DOCUMENTS, MIXTURE)
    mixed_df = mix(odd_docs, MIXTURE)
    assert mixed_df.columns == odd_docs.columns
    assert sum(words(row.text) for row in mixed_df.collect()) == sum(
        row.taken for row in plan
    )


def test_handles_empty_input_and_rejects_empty_weights(no_docs):
    assert plan_mix(no_docs, MIXTURE).collect() == mix(no_docs, MIXTURE).collect() == []
    with pytest.raises(ValueError, match="weights"):
        Mixture(())
