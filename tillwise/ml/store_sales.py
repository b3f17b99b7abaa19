"""Predict daily store sales from calendar features, store attributes and lagged sales."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    datediff,
    day,
    greatest,
    lit,
    month,
    monthname,
    split,
    weekday,
    weekofyear,
    when,
)

from tillwise.functions import clock, errors
from tillwise.functions.arithmetic import coalesce_zero
from tillwise.ml.evaluation import CANDIDATES, compare_learners
from tillwise.ml.learners import (
    Boosting,
    Forest,
    Learner,
    NotEnoughDataError,
    prepare_training_table,
)
from tillwise.ml.model_store import ModelBundle
from tillwise.operators.codebook import encode, fit_codebook
from tillwise.operators.ordering import with_lags
from tillwise.session import checkpoint, stored
from tillwise.sources.text_files import replace_csv

TARGET = "daily_sales"
PREDICTION = "predicted_sales"
LAGS = {f"sales_lag_{offset}": (TARGET, offset) for offset in (1, 3, 7)}
CODE_COLUMNS = {
    name: f"{name}_code" for name in ("school_holiday", "store_type", "assortment")
}
INPUTS = (
    *(
        "day_of_week",
        "is_weekend",
        "sale_year",
        "sale_month",
        "sale_day",
        "week_of_year",
    ),
    *(
        "promo",
        "promo2",
        "is_promo_month",
        "competition_distance",
        "competition_open_months",
    ),
    *CODE_COLUMNS.values(),
    *LAGS,
)

# Distance in metres imputed for stores with no known competitor.
NO_COMPETITION_DISTANCE = 100_000.0

BOOSTING = Boosting(trees=100, depth=5)
STORE_CANDIDATES: Mapping[str, Learner] = {
    **CANDIDATES,
    "forest": Forest(least_leaf_rows=10),
    "boosting": BOOSTING,
}

# Planned days have no lagged sales; impute the store's mean over this many days, ending on its last trading day.
_RECENT_MEAN_DAYS = 56


@dataclass(frozen=True)
class StoreData:
    """Encoded trading-day features for training, and the calendar year held out for validation."""

    rows: DataFrame
    codebook: DataFrame
    row_count: int
    validation_year: int

    @classmethod
    def of(
        cls, store_days: DataFrame, stores: DataFrame, validate: bool = True
    ) -> StoreData:
        """Encode the sales history, holding out the latest year only if ``validate`` is true."""
        year = F.year("sale_date")
        row_count, min_year, max_year = (
            _filter_trading_days(store_days)
            .select(count("*"), F.min(year), F.max(year))
            .first()
        )
        if not row_count or (validate and min_year == max_year):
            raise NotEnoughDataError("There are no trading days to train on.")
        codebook = fit_store_codebook(store_days, stores)
        features = prepare_training_table(
            build_day_features(store_days, stores, codebook),
            INPUTS,
            "day_id",
            row_count,
        )
        return cls(
            features, codebook, features.count(), max_year if validate else max_year + 1
        )

    @property
    def training(self) -> DataFrame:
        """The training split: rows before the validation year."""
        return self.rows.filter(col("sale_year") < self.validation_year)

    @property
    def validation(self) -> DataFrame:
        """The validation split: rows in the validation year."""
        return self.rows.filter(col("sale_year") >= self.validation_year)


def fit_store_codebook(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    """Fit a codebook on the holiday flags, store types and assortments that occur on trading days."""
    combinations = (
        _filter_trading_days(store_days).select("store_id", "school_holiday").distinct()
    )
    return fit_codebook(
        _join_store_attributes(combinations, stores), list(CODE_COLUMNS)
    )


def build_day_features(
    store_days: DataFrame, stores: DataFrame, codebook: DataFrame
) -> DataFrame:
    """Build features for deduplicated trading days. Lag offsets count trading days, and missing lags default to 0."""
    lagged = with_lags(
        _filter_trading_days(store_days).distinct(),
        ["sale_date", "day_id"],
        LAGS,
        ["store_id"],
    )
    features = _with_features(lagged.fillna(0, list(LAGS)), stores, codebook)
    return features.select("day_id", "store_id", "sale_date", *INPUTS, TARGET)


def train(data: StoreData, boosting: Boosting = BOOSTING) -> ModelBundle:
    """Train the model and record its metrics on the validation year."""
    regressor = boosting.fit(data.training, TARGET, PREDICTION)
    actual = col(TARGET)
    predicted = col(PREDICTION)
    metric_exprs = [
        *errors.regression_metrics(actual, predicted),
        errors.mape(actual, predicted, "positive").alias("mape"),
    ]
    metrics = {
        TARGET: regressor.transform(data.validation).agg(*metric_exprs).first().asDict()
    }
    metadata = {
        "inputs": list(INPUTS),
        "row_count": data.row_count,
        "settings": asdict(boosting),
        "metrics": metrics,
    }
    return ModelBundle({TARGET: regressor}, data.codebook, metadata)


def compare(
    data: StoreData, learners: Mapping[str, Learner] = STORE_CANDIDATES
) -> DataFrame:
    """Rank the candidate models by their error on the validation year."""
    return compare_learners(
        data.training, data.validation, INPUTS, TARGET, learners, "positive"
    )


def predict_planned_days(
    store_days: DataFrame, stores: DataFrame, model: ModelBundle
) -> DataFrame:
    """Predict sales for each day whose sales are null, returning 0 if the store will be closed.

    Lag features for stores with no history are imputed with the mean across stores.
    """
    recent_means = _compute_recent_means(_filter_trading_days(store_days))
    imputed_lag = coalesce(
        "level", recent_means.select(avg("level")).scalar(), lit(0.0)
    )
    planned_days = (
        store_days.filter(col(TARGET).isNull())
        .distinct()
        .join(recent_means, "store_id", "left")
    )
    features = _with_features(
        planned_days.withColumns(dict.fromkeys(LAGS, imputed_lag)),
        stores,
        model.codebook,
    )
    predicted_sales = when(col("is_open") == 0, 0.0).otherwise(
        greatest(PREDICTION, lit(0.0))
    )
    return model.predict(features).select(
        "day_id", "store_id", "sale_date", predicted_sales.alias(PREDICTION)
    )


def export_planned_days(
    store_days: DataFrame, stores: DataFrame, model: ModelBundle, output: str
) -> DataFrame:
    """Write each planned day's ID and prediction to ``output`` as CSV, and return the predictions with all columns."""
    predictions = checkpoint(predict_planned_days(store_days, stores, model))
    replace_csv(predictions.select("day_id", PREDICTION), output)
    return predictions


def _filter_trading_days(store_days: DataFrame) -> DataFrame:
    return store_days.filter((col("is_open") == 1) & (col(TARGET) > 0)).select(
        "day_id", "store_id", "sale_date", TARGET, "promo", "school_holiday"
    )


def _compute_recent_means(trading_days: DataFrame) -> DataFrame:
    """Compute each store's recent mean daily sales. Older days are filtered out before grouping by date."""
    last_dates = trading_days.groupBy("store_id").agg(
        F.max("sale_date").alias("last_date")
    )
    recent_means = (
        trading_days.join(stored(last_dates, "last-days"), "store_id")
        .filter(datediff("last_date", "sale_date") < _RECENT_MEAN_DAYS)
        .groupBy("store_id", "sale_date")
        .agg(avg(TARGET).alias(TARGET))
        .groupBy("store_id")
        .agg(avg(TARGET).alias("level"))
    )
    return stored(recent_means, "store-levels")


def _join_store_attributes(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    return store_days.join(stores, "store_id", "left").fillna("0", list(CODE_COLUMNS))


def _with_features(
    store_days: DataFrame, stores: DataFrame, codebook: DataFrame
) -> DataFrame:
    sale_date = col("sale_date")
    is_promo_month = array_contains(split("promo_interval", ","), monthname(sale_date))
    return encode(
        _join_store_attributes(store_days, stores), codebook, CODE_COLUMNS
    ).withColumns(
        {
            "day_of_week": weekday(sale_date),
            "is_weekend": clock.is_weekend(sale_date).cast("int"),
            "sale_year": F.year(sale_date),
            "sale_month": month(sale_date),
            "sale_day": day(sale_date),
            "week_of_year": weekofyear(sale_date),
            "promo": coalesce_zero("promo"),
            "promo2": coalesce_zero("promo2"),
            "is_promo_month": coalesce_zero(is_promo_month.cast("int")),
            "competition_distance": coalesce(
                "competition_distance", lit(NO_COMPETITION_DISTANCE)
            ),
            "competition_open_months": _months_of_competition(sale_date),
        }
    )


def _months_of_competition(sale_date: Column) -> Column:
    years = F.year(sale_date) - coalesce("competition_since_year", F.year(sale_date))
    return greatest(
        12 * years + month(sale_date) - coalesce("competition_since_month", lit(1)),
        lit(0),
    )
