"""Jobs that load folders of uploaded CSV files and forecast directly from them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from spokecast.jobs.scoring import predict
from spokecast.jobs.training import train
from spokecast.operators.frames import cached
from spokecast.operators.uploads import (
    SCORING_FOLDER,
    TRAINING_FOLDER,
    classify_lines,
    select_loadable_records,
    select_rejected_lines,
)
from spokecast.settings import Settings
from spokecast.sources.upload_files import number_lines, read_raw_lines, with_positions


@contextmanager
def classified_uploads(raw_lines: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield the lines uploaded to `folder`, classified as loadable or rejected.

    Only the typed result is cached, for the duration of the `with` block. It retains the raw text
    of rejected lines only.
    """
    classified = classify_lines(number_lines(with_positions(raw_lines), folder))
    with cached(classified.drop("folder", "missing_columns")) as lines:
        yield lines


def load_uploads(root: str, folder: str, settings: Settings) -> DataFrame:
    """Load all files in `folder` under `root` into one typed table and return it.

    Malformed lines and files missing a required column are quarantined with their raw text.
    """
    table_name = f"{folder}_uploads"
    with classified_uploads(
        read_raw_lines(settings.spark, f"{root}/{folder}"), folder
    ) as lines:
        loaded = settings.table(table_name).replace(select_loadable_records(lines))
        settings.quarantine(table_name).replace(select_rejected_lines(lines))
    return loaded


def forecast_uploads(root: str, settings: Settings) -> DataFrame:
    """Train on the training folder under `root`, score the scoring folder, and return the forecasts."""
    train(load_uploads(root, TRAINING_FOLDER, settings), settings)
    return predict(load_uploads(root, SCORING_FOLDER, settings), settings)
