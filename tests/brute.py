"""Brute-force reference implementations of scoring and evaluation, used to verify the distributed ones."""

from collections import defaultdict

import numpy as np

from shelfrank.training import FactorModel


class Scores:
    """A dense user-item score matrix."""

    def __init__(self, users, items, matrix) -> None:
        self.users, self.items = list(users), list(items)
        self.of = dict(zip(self.users, matrix))
        self._column = {item: column for column, item in enumerate(self.items)}

    @classmethod
    def from_vectors(cls, users: dict, items: dict) -> "Scores":
        item_matrix = np.array(list(items.values()))
        return cls(
            users,
            items,
            [(item_matrix * vector).sum(axis=1) for vector in users.values()],
        )

    @classmethod
    def from_model(cls, model: FactorModel, users, items) -> "Scores":
        weights = {
            (row.side, row.feature): np.array([*row.factors, row.bias])
            for row in model.rows.collect()
        }
        zero = np.zeros(model.n_components + 1)

        def sum_feature_vectors(ids, side, features, id_side=None) -> dict:
            totals = {
                key: weights.get(
                    (side if features is None else id_side, str(key)), zero
                )
                for key in ids
            }
            for key, feature, weight in [] if features is None else features.collect():
                if key in totals:
                    totals[key] = totals[key] + weight * weights.get(
                        (side, feature), zero
                    )
            return totals

        user_vectors = sum_feature_vectors(users, "user", model.design.user_features)
        item_vectors = sum_feature_vectors(
            items, "item", model.design.item_features, "item_id"
        )
        return cls.from_vectors(
            {user: [*vector, 1] for user, vector in user_vectors.items()},
            {
                item: [*vector[:-1], 1, vector[-1]]
                for item, vector in item_vectors.items()
            },
        )

    def score(self, user, item) -> float:
        return float(self.of[user][self._column[item]])

    def top(self, user, n: int, excluded=()) -> list:
        ranking = sorted(zip(-self.of[user], self.items))
        return [item for _, item in ranking if item not in excluded][:n]

    def ranked_rows(self, n: int, excluded: dict | None = None) -> list[tuple]:
        return [
            (user, rank, item, self.score(user, item))
            for user in self.users
            for rank, item in enumerate(
                self.top(user, n, (excluded or {}).get(user, ())), 1
            )
        ]

    def auc(self, user, positives, excluded=()) -> float | None:
        pos_scores = np.array([self.score(user, item) for item in positives])[:, None]
        neg_scores = np.delete(
            self.of[user], [self._column[item] for item in (*positives, *excluded)]
        )
        return (
            float(((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2).mean())
            if len(neg_scores)
            else None
        )

    def mean_auc(self, positives: dict, users=None) -> float:
        return float(
            np.mean(
                [
                    self.auc(user, positives[user])
                    for user in users or positives
                    if positives[user]
                ]
            )
        )


def group_items_by_user(pairs) -> dict:
    """Group items by user, preserving input order. Unknown users map to an empty list."""
    items = defaultdict(list)
    for user, item, *_ in pairs:
        items[user].append(item)
    return items
