"""An interpretable rule ensemble for quality classification (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees over text statistics generate one candidate rule per root-to-node path. Lasso
logistic regression selects and weights a sparse subset, which is compiled to one Spark expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.expressions import let, text_or_empty
from barcast.llm.logistic import fit_logistic, logit, sigmoid
from barcast.llm.rows import nest_doc, unnest_doc, with_struct_fields
from barcast.llm.sampling import class_weights, sample_labelled_docs
from barcast.llm.text_statistics import MEASURES, text_statistics
from barcast.runtime import scratch_scope

FeatureArrays = dict[str, np.ndarray]

_LEARNING_RATE = 0.15
_ROW_SUBSAMPLE_RATE = 0.6
_FEATURES_PER_TREE = 5
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    measure: str
    above: bool
    edge: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.edge:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: Column | FeatureArrays) -> Column | np.ndarray:
    """Return whether all conditions of ``rule`` match, given a Spark struct or feature arrays."""
    matches = (
        features[name] > cutoff if above else features[name] <= cutoff
        for name, above, cutoff in rule
    )
    return reduce(and_, matches)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    rules: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 8000,
        n_trees: int = 40,
        depth: int = 3,
        l1: float = 1e-3,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Fit to the binary ``label_col`` of ``labels``, using up to ``max_rows`` texts per class.

        Only text statistics are collected to the driver. Texts are deduplicated, and null ids and
        labels are ignored. Unless both classes are present, the model has no rules and scores every
        text with the smoothed positive rate, which is 0.5 when there are no labels.
        """
        with scratch_scope(docs.sparkSession):
            sample, positive_rate = sample_labelled_docs(
                docs, labels, label_col, max_rows
            )
            table = (
                with_struct_fields(sample, text_statistics(F.col("text")))
                .drop("text")
                .toArrow()
            )
        table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
        targets = table["label"].to_numpy()
        if len(set(targets)) < 2:
            return cls(logit(positive_rate), {})
        features = {name: table[name].to_numpy() for name in MEASURES}
        weights = class_weights(targets, positive_rate)
        rules = _generate_candidate_rules(
            features, targets, weights, n_trees, depth, seed
        )
        # Collapse rows with the same label and rule matches into one row with their summed weight.
        indicators = np.column_stack(
            [targets == 1, *(holds(rule, features) for rule in rules)]
        )
        _, unique_indices, group_ids = np.unique(
            np.packbits(indicators, axis=1),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        intercept, coefficients = fit_logistic(
            indicators[unique_indices, 1:],
            targets[unique_indices],
            np.bincount(group_ids.ravel(), weights),
            l1=l1,
        )
        return cls(
            intercept, {rule: float(w) for rule, w in zip(rules, coefficients) if w}
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if >= ``threshold``).

        Both depend only on the full text, so duplicate rows get the same result. Null text is
        treated as empty. Existing columns with these names are replaced, and empty input gives
        empty output. Runs as a projection of built-in functions.
        """

        def predict_probability(features: Column) -> Column:
            terms = [
                holds(rule, features).cast("int") * w for rule, w in self.rules.items()
            ]
            margin = F.aggregate(
                F.array(F.lit(self.intercept), *terms), F.lit(0.0), F.try_add
            )
            return 1 / (1 + F.exp(-margin))

        def build_prediction(score: Column) -> Column:
            predicted = (score >= threshold).cast("int")
            return F.struct(score.alias("score"), predicted.alias("predicted"))

        return with_struct_fields(
            docs,
            let(
                let(text_statistics(text_or_empty()), predict_probability),
                build_prediction,
            ),
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
        scored = self.score(nest_doc(docs, F.col("text")), threshold)
        return unnest_doc(scored.filter("predicted = 1"))

    def __str__(self) -> str:
        ranked_rules = sorted(self.rules.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _generate_candidate_rules(
    features: FeatureArrays,
    targets: np.ndarray,
    weights: np.ndarray,
    n_trees: int,
    depth: int,
    seed: int,
) -> list[Rule]:
    """Return gradient-boosted tree paths, keeping the shortest of any that match the same rows."""
    rng = np.random.default_rng(seed)
    margin = np.full(len(targets), logit(weights @ targets))
    paths: list[Rule] = []
    for _ in range(n_trees):
        probs = sigmoid(margin)
        residual = weights * (targets - probs)
        hessian = weights * (probs * (1 - probs) + 1e-3)
        rows = np.flatnonzero(rng.random(len(targets)) < _ROW_SUBSAMPLE_RATE)
        feature_names = rng.choice(MEASURES, _FEATURES_PER_TREE, replace=False).tolist()
        tree_features = {name: features[name] for name in feature_names}
        for path, is_leaf in _grow_tree(
            tree_features, residual, hessian, rows, (), depth
        ):
            paths.append(path)
            if is_leaf:
                in_leaf = holds(path, features)
                margin[in_leaf] += (
                    _LEARNING_RATE * residual[in_leaf].sum() / hessian[in_leaf].sum()
                )
    unique_rules: dict[bytes, Rule] = {}
    for path in sorted(paths, key=len):
        unique_rules.setdefault(np.packbits(holds(path, features)).tobytes(), path)
    return list(unique_rules.values())


def _grow_tree(
    features: FeatureArrays,
    residual: np.ndarray,
    hessian: np.ndarray,
    rows: np.ndarray,
    path: Rule,
    depth: int,
) -> Iterator[tuple[Rule, bool]]:
    """Grow the subtree at ``path``, yielding ``(path, is_leaf)`` for each node with a non-empty path."""
    split = (
        _find_best_split(features, residual[rows], hessian[rows], rows)
        if depth
        else None
    )
    if path:
        yield path, split is None
    if split:
        for above in (False, True):
            condition = split._replace(above=above)
            child_rows = rows[holds((condition,), features)[rows]]
            yield from _grow_tree(
                features, residual, hessian, child_rows, (*path, condition), depth - 1
            )


def _find_best_split(
    features: FeatureArrays, residual: np.ndarray, hessian: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the split with the highest gain, placed midway between two adjacent feature values."""
    if len(rows) < 2 * _MIN_LEAF_ROWS:
        return None
    best_split = None
    best_gain = residual.sum() ** 2 / hessian.sum() + 1e-6
    candidates = np.arange(_MIN_LEAF_ROWS - 1, len(rows) - _MIN_LEAF_ROWS)
    for name, column in features.items():
        order = np.argsort(column[rows], kind="stable")
        values = column[rows][order]
        cum_residual = np.cumsum(residual[order])
        cum_hessian = np.cumsum(hessian[order])
        gains = cum_residual[candidates] ** 2 / cum_hessian[candidates]
        gains += (cum_residual[-1] - cum_residual[candidates]) ** 2 / (
            cum_hessian[-1] - cum_hessian[candidates]
        )
        gains[values[candidates] == values[candidates + 1]] = 0
        if gains.max() > best_gain:
            split_index = candidates[gains.argmax()]
            best_gain = gains.max()
            best_split = Condition(
                name, True, float(values[split_index] + values[split_index + 1]) / 2
            )
    return best_split
