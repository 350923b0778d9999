"""Prevent an incrementally built table from mixing snapshot dates or exchange rates across runs."""

import json

from pyspark.sql import SparkSession

from duebook.settings import Settings
from duebook.sources.filesystem import Location


def pin_settings(spark: SparkSession, folder: str, settings: Settings) -> None:
    """Save the settings in the folder on first use, and validate that they match on later runs.

    Raises:
        ValueError: If the folder was initialized with different settings.
    """
    current_settings = {
        "snapshot": settings.snapshot.isoformat(),
        "rates": {currency: float(rate) for currency, rate in settings.rates.items()},
        "date_format": settings.date_format,
    }
    settings_file = Location(spark, folder) / "_settings.json"
    if not (saved_json := settings_file.read_text()):
        settings_file.write_text(json.dumps(current_settings))
    elif json.loads(saved_json) != current_settings:
        raise ValueError(f"{folder} was started with other settings: {saved_json}")
