"""Configuration for the dated feeds, with one section per feed type."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from shelfwise.ingest.windows import LoadType, LoadWindow


@dataclass(frozen=True, kw_only=True)
class FeedConfig:
    """Source, target and load window settings for a feed.

    Attributes:
        source: the feed's landing folder.
        regions: the region folders that a shelf feed requires, in export order.
        schema: the schema of the source files; inferred if omitted.
        day_range: the number of dates in a run's load window.
        load_type: whether the window extends backward or, for a history load, forward.
        start_date: a fixed start date that overrides the feed's anchor date or the control log.
        table: the target catalog table for reloads.
        export_folder: the output folder for text exports.
        control_log: the catalog table that tracks completed exports.
        file_prefix: the prefix before the date in a service-level file name.
        file_extension: the extension of service-level files.
    """

    source: str
    regions: Sequence[str] = ()
    schema: str | None = None
    day_range: int = 1
    load_type: LoadType = LoadType.REGULAR
    start_date: date | None = None
    table: str | None = None
    export_folder: str | None = None
    control_log: str | None = None
    file_prefix: str = "Service_Level_"
    file_extension: str = ".parquet"

    def require(self, *settings: str) -> None:
        """Raise ``ValueError`` if any of the given settings is unset or empty."""
        missing = [name for name in settings if not getattr(self, name)]
        if missing:
            raise ValueError(
                f"the configuration of {self.source} lacks {', '.join(missing)}"
            )

    def window(self, start: date, day_range: int | None = None) -> LoadWindow:
        return LoadWindow(
            start, self.day_range if day_range is None else day_range, self.load_type
        )


# Feed configurations keyed by uppercase feed type.
Configuration = Mapping[str, FeedConfig]


def parse_configuration(toml_text: str) -> Configuration:
    """Parse TOML with one table per feed type, whose keys are the attributes of ``FeedConfig``."""
    configuration = {}
    for feed_type, settings in tomllib.loads(toml_text).items():
        load_type = LoadType[settings.pop("load_type", "regular").upper()]
        configuration[feed_type.upper()] = FeedConfig(**settings, load_type=load_type)
    return configuration


def get_feed_config(
    configuration: Configuration, feed_type: str
) -> tuple[str, FeedConfig]:
    """Return the uppercase feed type and its configuration, using a case-insensitive lookup."""
    feed_type = feed_type.upper()
    if feed_type not in configuration:
        raise ValueError(
            f"feed type {feed_type} is not among {', '.join(configuration)}"
        )
    return feed_type, configuration[feed_type]
