"""Standardise each channel of a sequence within its own window.

Implements the instance normalisation of Nie et al., "A Time Series is Worth 64 Words" (2023), with
a patch length of one. This separates a week's pattern from its mean and scale.

Sums are unrolled so that Spark can use code generation. The higher-order functions ``aggregate``
and ``transform`` are interpreted, which is several times slower.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from loadline.operators.features import CHANNELS, WINDOW

# Added to every variance, so that a constant channel standardises to zeros.
VARIANCE_FLOOR = 1e-5

# Maximum plausible daily values. The model's mean and scale inputs are clamped to these, so that
# a single outlier can neither dominate the fit nor make a prediction infinite.
LEVEL_LIMITS = {"steps": 200_000, "avg_hr": 300, "work_hours": 24, "deliveries": 1000}

# Readings up to this magnitude cannot overflow the sum of squares.
_LARGEST_READING = 1e150


def build_sequence_patches(
    sequences: DataFrame, window_size: int = WINDOW
) -> DataFrame:
    """Return one row per sample and channel. Missing readings are skipped and yield null patches."""
    channels_df = sequences.select(
        "record_id",
        "seq",
        posexplode(lit(list(CHANNELS))).alias("channel_no", "channel"),
    )
    return _standardise(
        channels_df, {"window": "channel_no"}, window_size, has_gaps=True
    ).selectExpr(
        "record_id",
        "channel",
        "window_count AS observed",
        "window_mean",
        "window_scale",
        f"array({_patches_sql('window', window_size)}) AS patches",
    )


def with_model_inputs(df: DataFrame, window_size: int = WINDOW) -> DataFrame:
    """Add ``inputs`` for a complete ``seq``: each channel's patches, then the means and scales."""
    channels = {f"_{channel}": str(index) for index, channel in enumerate(CHANNELS)}
    patch_exprs = [_patches_sql(prefix, window_size) for prefix in channels]
    stat_exprs = [
        _clamp_sql(f"_{channel}_{stat}", LEVEL_LIMITS[channel])
        for stat in ("mean", "scale")
        for channel in CHANNELS
    ]
    inputs = F.expr(f"array({', '.join(patch_exprs + stat_exprs)})")
    return _standardise(df, channels, window_size).select(
        *df.columns, inputs.alias("inputs")
    )


def _standardise(
    df: DataFrame, channels: dict[str, str], window_size: int, has_gaps: bool = False
) -> DataFrame:
    """Add the readings and their count, mean and scale for each column prefix and channel index."""
    term_template = "coalesce({}, 0)" if has_gaps else "{}"
    reading_template = "{}" if has_gaps else _clamp_sql("{}", _LARGEST_READING)
    readings, counts, means, scales = [], [], [], []
    for prefix, index in channels.items():
        day_cols = [f"{prefix}_{day}" for day in range(window_size)]
        count = (
            " + ".join(f"int({x} IS NOT NULL)" for x in day_cols)
            if has_gaps
            else window_size
        )
        total = " + ".join(map(term_template.format, day_cols))
        sum_squares = " + ".join(
            term_template.format(f"pow({x} - {prefix}_mean, 2)") for x in day_cols
        )
        variance = f"try_divide({sum_squares}, {prefix}_count)"
        values = (
            reading_template.format(f"seq[{day}][{index}]")
            for day in range(window_size)
        )
        readings += [f"{value} AS {x}" for value, x in zip(values, day_cols)]
        counts.append(f"{count} AS {prefix}_count")
        means.append(f"try_divide({total}, {prefix}_count) AS {prefix}_mean")
        scales.append(f"sqrt({variance} + {VARIANCE_FLOOR}) AS {prefix}_scale")
    for exprs in (readings, counts, means, scales):
        df = df.selectExpr("*", *exprs)
    return df


def _clamp_sql(expr: str, limit: float) -> str:
    return f"least(greatest({expr}, -{limit}D), {limit}D)"


def _patches_sql(prefix: str, window_size: int) -> str:
    return ", ".join(
        f"({prefix}_{day} - {prefix}_mean) / {prefix}_scale"
        for day in range(window_size)
    )
