"""The configuration file of one deployment. `studyclock.example.toml` explains each entry."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from studyclock.jobs.retry import RetryPolicy
from studyclock.settings import Settings
from studyclock.sources import Source

_REQUIRED_KEYS = {"source", "time_zone", "client_text"}

# Maps each config key to the parser for the `Settings` field of the same name.
_SETTING_PARSERS = {
    "client_text": str,
    "automated_readers": tuple,
    "tat_limits": lambda limits: tuple(limits.items()),
    "special_xray_limit": int,
    "link_base": str,
}


@dataclass(frozen=True)
class Config:
    """Source table location, source time zone, business rule settings and retry policy."""

    source: Source
    time_zone: ZoneInfo
    settings: Settings
    retry: RetryPolicy

    @classmethod
    def read(cls, path: str | Path) -> Config:
        """Load and validate a TOML config file.

        Raises:
            ValueError: If a required key is missing or a key is unknown. A misspelt key would
                otherwise silently fall back to the default.
        """
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        errors = [
            f"{name} is missing" for name in sorted(_REQUIRED_KEYS - raw_config.keys())
        ]
        allowed_keys = {*_REQUIRED_KEYS, *_SETTING_PARSERS, "retry"}
        errors += [
            f"{name} is not a setting"
            for name in raw_config
            if name not in allowed_keys
        ]
        if errors:
            raise ValueError(f"{path}: {'; '.join(errors)}")
        try:
            time_zone = ZoneInfo(raw_config["time_zone"])
            retry = RetryPolicy(**raw_config.get("retry", {}))
        except (ZoneInfoNotFoundError, TypeError) as error:
            raise ValueError(f"{path}: {error}") from error
        fields = {
            name: parse(raw_config[name])
            for name, parse in _SETTING_PARSERS.items()
            if name in raw_config
        }
        return cls(raw_config["source"], time_zone, Settings(**fields), retry)

    def now(self) -> datetime:
        """Return the current naive datetime in the source time zone, regardless of the host's."""
        return datetime.now(self.time_zone).replace(tzinfo=None, microsecond=0)
