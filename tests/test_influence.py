import numpy as np
import pytest

from quarry.operators.influence import influence
from quarry.plans import social


def _exact(ids, lists, damping=0.85):
    """The solution of the linear equations, members without links spread over all."""
    at, n = {x: i for i, x in enumerate(ids)}, len(ids)
    passes = np.zeros((n, n))
    for x, targets in zip(ids, lists):
        known = {t for t in (targets if targets is not None else []) if t in at and t != x}
        passes[[at[t] for t in known] or slice(None), at[x]] = 1 / (len(known) or n)
    return np.linalg.solve(np.eye(n) - damping * passes, np.full(n, (1 - damping) / n))


GRAPHS = {
    "ring": [[1], [2], [3], [4], [0]],
    "chain": [[1], [2], [3], [4], None],
    "star": [[], [0], [0], [0], [0, 1]],
    "two pairs that trap influence": [[1], [0], [3], [2], [0]],
    "no links": [None, [], None, [], None],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_influence_solves_the_equations(spark, name):
    lists = GRAPHS[name]
    got = influence(spark.createDataFrame(list(enumerate(lists)), "id long, targets array<long>"))
    values = np.array([r.influence for r in got.orderBy("id").collect()])
    assert np.allclose(values, _exact(range(5), lists), rtol=1e-4, atol=0)
    assert abs(values.sum() - 1) < 1e-9


def test_influence_of_no_members(spark):
    assert influence(spark.createDataFrame([], "id long, targets array<long>")).count() == 0


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_account_influence(spark, request, folder):
    d = request.getfixturevalue(folder)
    accounts = social.accounts(spark, d).toPandas()
    got = social.account_influence(spark, d).toPandas().set_index("account_id").loc[accounts.account_id]
    assert len(got) == len(accounts) and got.screen_name.tolist() == accounts.screen_name.tolist()
    lists = [None if x is None else [i for i in x if i == i and i is not None] for x in accounts.friend_ids]
    assert np.allclose(got.influence, _exact(accounts.account_id, lists), rtol=1e-4, atol=0)
    followers = {x: 0 for x in accounts.account_id}
    for account, targets in zip(accounts.account_id, lists):
        for target in set(targets or []) - {account}:
            if target in followers:
                followers[target] += 1
    assert got.n_followers.tolist() == [followers[x] for x in accounts.account_id]


def test_rounds_end_once_every_value_is_close_enough(spark, monkeypatch):
    """Among many members who all follow a few popular ones, 13 rounds bring every value within its share."""
    written = []
    monkeypatch.setattr("quarry.operators.influence.stored", lambda df, name: written.append(name) or df.localCheckpoint())
    rng = np.random.default_rng(5)
    lists = [[int(t) for t in {i % 3, *rng.integers(0, 3000, 8).tolist()} - {i}] for i in range(3000)]
    got = influence(spark.createDataFrame(list(enumerate(lists)), "id long, targets array<long>")).orderBy("id").toPandas()
    assert np.allclose(got.influence, _exact(range(3000), lists), rtol=1e-4, atol=0)
    assert len(written) <= 1 + 13
