"""In-memory NumPy reference implementations of the linear models."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from nightrate.listings import CATEGORY_COLUMNS, NUMERIC_FEATURES
from tests.support import sql_result

FEATURES = (*CATEGORY_COLUMNS, *NUMERIC_FEATURES)


def split_rows(data_dir: str) -> pd.DataFrame:
    df = sql_result("split_rows", data_dir).to_pandas().sort_values("listing_id")
    return df.assign(log_price=np.log(df.price))


def load_train_and_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training and test sets, excluding test rows with categories unseen in training."""
    df = split_rows(data_dir)
    train = df[df.split == "train"]
    return train, filter_seen_categories(train, df[df.split == "test"])


def filter_seen_categories(train: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    return df[np.all([df[name].isin(train[name]) for name in CATEGORY_COLUMNS], axis=0)]


def design_matrix(
    train: pd.DataFrame, df: pd.DataFrame, features: Sequence[str] = FEATURES
) -> np.ndarray:
    """Return an intercept column plus the non-constant one-hot and numeric features, standardized on ``train``."""

    def encode_features(frame: pd.DataFrame) -> np.ndarray:
        categories = [name for name in features if name in CATEGORY_COLUMNS]
        indicators = [
            frame[name] == value
            for name in categories
            for value in train[name].unique()
        ]
        return np.column_stack(
            [*indicators, *[frame[name] for name in features if name not in categories]]
        )

    x_train = encode_features(train)
    non_constant = x_train.min(axis=0) < x_train.max(axis=0)
    standardized = (encode_features(df) - x_train.mean(axis=0))[
        :, non_constant
    ] / x_train.std(axis=0)[non_constant]
    return np.column_stack([np.ones(len(df)), standardized])


def predict_least_squares(
    train: pd.DataFrame, label, df: pd.DataFrame, features: Sequence[str] = FEATURES
) -> np.ndarray:
    weights = np.linalg.lstsq(design_matrix(train, train, features), label, rcond=1e-9)[
        0
    ]
    return design_matrix(train, df, features) @ weights


def ridge(train: pd.DataFrame, df: pd.DataFrame, penalty: float) -> np.ndarray:
    x = design_matrix(train, train)
    shrinkage = penalty * np.diag([0] + [1] * (x.shape[1] - 1))
    return design_matrix(train, df) @ np.linalg.solve(
        x.T @ x / len(x) + shrinkage, x.T @ train.price / len(x)
    )


def elastic_net_weights(train: pd.DataFrame, l1: float, l2: float) -> np.ndarray:
    x = design_matrix(train, train)
    gram = x.T @ x / len(x)
    xty = x.T @ train.log_price / len(x)
    weights = np.zeros(len(gram))
    weights[0] = train.log_price.mean()
    for _ in range(20_000):
        for j in range(1, len(weights)):
            rho = xty[j] - gram[j] @ weights + weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (1 + l2)
    return weights


def gamma_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit a log-link gamma GLM by Fisher scoring with a small, fixed step size."""
    x_pinv = np.linalg.pinv(x, rcond=1e-9)
    weights = x_pinv @ np.log(y)
    for _ in range(20_000):
        weights += 0.002 * x_pinv @ (y / np.exp(x @ weights) - 1)
    return weights


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


def r2(predicted, actual) -> float:
    return 1 - rmse(predicted, actual) ** 2 / float(np.var(actual))


def log_linear_rmse(data_dir: str) -> float:
    """Return the linear model's holdout RMSE on log price, the baseline for the tree models."""
    train, test = load_train_and_test(data_dir)
    return rmse(predict_least_squares(train, train.log_price, test), test.log_price)


def scored_records(data_dir: str) -> pd.DataFrame:
    """Return the distinct feed records with their ``status`` and linear ``prediction`` (NaN if not scored)."""
    train, _ = load_train_and_test(data_dir)
    medians = (
        sql_result("imputation_skew_report", data_dir)
        .to_pandas()
        .set_index("column_name")
        .fill_value
    )
    records = sql_result("typed_scrapes", data_dir).to_pandas().sort_values("record_id")
    records = records.join(
        records[medians.index].isna().astype(float).add_suffix("_na")
    ).fillna(medians)
    failure_masks = {
        "rejected": ~(
            records.host_is_superhost.isin(["t", "f"]) & (records.minimum_nights <= 365)
        ),
        "incomplete": records[list(FEATURES)].isna().any(axis=1),
        "unseen_category": ~records.record_id.isin(
            filter_seen_categories(train, records).record_id
        ),
    }
    status = np.select(list(failure_masks.values()), list(failure_masks), "scored")
    prediction = np.where(
        status == "scored", predict_least_squares(train, train.price, records), np.nan
    )
    return records.assign(status=status, prediction=prediction)
