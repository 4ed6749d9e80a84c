"""Mean target encoding for tree models: each category value is encoded as the mean label of its training rows.

Under squared loss, the optimal categorical split is a threshold on the values sorted by mean label (Fisher, 1958). One
number per value therefore works at any cardinality, whereas Spark's native handling needs a bin for every value.
"""

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.ml.encoding import indexed_categories
from nightrate.ml.formulas import formula_stage

_FOLDS = 10
# With this many rows, a single row barely affects the mean, and out-of-fold encoding would only add noise.
_FREQUENT_CATEGORY_ROWS = 100


class MeanTargetEncoder(
    Estimator, HasInputCols, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Target-encode ``category_indexer`` output as ``<column>_mean``. Unseen values get the global mean."""

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        return self.fit_with_folds(dataset, "0")[0]

    def fit_with_folds(
        self, dataset: DataFrame, row_hash: str
    ) -> tuple[SQLTransformer, SQLTransformer]:
        """Return a scoring stage and a training stage. The SQL expression ``row_hash`` assigns rows to folds.

        The training stage uses out-of-fold means for rare values. Otherwise, target leakage would make an
        uninformative high-cardinality column look important.
        """
        sizes = {
            name: category.size
            for name, category in indexed_categories(
                dataset, self.getInputCols()
            ).items()
        }
        if not sizes:
            return formula_stage([], {}), formula_stage([], {})
        offsets = np.cumsum([0, *sizes.values()])
        value_exprs = {
            f"{name}_mean": f"({offset} + int(`{name}_index`))"
            for name, offset in zip(sizes, offsets)
        }
        cell_exprs = {
            name: f"{expr} * {_FOLDS} + int(pmod({row_hash}, {_FOLDS}))"
            for name, expr in value_exprs.items()
        }

        exploded_df = dataset.selectExpr(
            f"explode(array({', '.join(cell_exprs.values())})) AS cell",
            f"`{self.getLabelCol()}`",
        )
        stats = (
            exploded_df.groupBy("cell")
            .agg(F.count("*"), F.sum(self.getLabelCol()))
            .toArrow()
        )
        counts, sums = (
            np.bincount(stats[0], stats[i], offsets[-1] * _FOLDS).reshape(-1, _FOLDS)
            for i in (1, 2)
        )
        all_counts = counts.sum(axis=1, keepdims=True)
        all_sums = sums.sum(axis=1, keepdims=True)
        is_rare = all_counts < _FREQUENT_CATEGORY_ROWS

        def build_lookup(
            total: np.ndarray, count: np.ndarray, index_exprs: dict[str, str]
        ) -> SQLTransformer:
            means = np.divide(
                total,
                count,
                out=np.full(total.shape, sums.sum() / counts.sum()),
                where=count > 0,
            )
            # Round to float32: floating-point sums vary between runs, which could shift a tree's split thresholds.
            rounded = means.ravel().astype(np.float32)
            return formula_stage(
                rounded,
                {name: f"constants[{expr}]" for name, expr in index_exprs.items()},
            )

        return build_lookup(all_sums, all_counts, value_exprs), build_lookup(
            all_sums - is_rare * sums, all_counts - is_rare * counts, cell_exprs
        )
