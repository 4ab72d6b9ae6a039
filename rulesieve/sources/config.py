"""TOML configuration files that specify a deployment's tables and rule file."""

from __future__ import annotations

import json
import posixpath
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from rulesieve.storage import read_text, write_text

DEFAULT_RULE_FILE = "rules.tsv"


@dataclass(frozen=True)
class Config:
    """Settings loaded from a configuration file."""

    path: str
    settings: Mapping[str, Any]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Config:
        return cls(path, read_toml(spark, path))

    def overridden(self, **settings: str | None) -> Config:
        """Return a copy with the given overrides applied, ignoring None and empty values."""
        return Config(
            self.path,
            {
                **self.settings,
                **{name: value for name, value in settings.items() if value},
            },
        )

    def require(self, name: str) -> str:
        value = self.settings.get(name)
        if not isinstance(value, str) or not value:
            raise ValueError(f"{self.path} lacks the setting {name}")
        return value

    @property
    def rule_file(self) -> str:
        """The path to the rule file. Relative paths are resolved against the configuration file's directory."""
        rule_path = (
            self.require("rule_file")
            if "rule_file" in self.settings
            else DEFAULT_RULE_FILE
        )
        return (
            rule_path
            if urlparse(rule_path).scheme
            else posixpath.join(posixpath.dirname(self.path), rule_path)
        )


def read_toml(spark: SparkSession, path: str) -> dict[str, Any]:
    return tomllib.loads(read_text(spark, path))


def write_toml(spark: SparkSession, path: str, settings: Mapping[str, str]) -> None:
    """Write string settings to a new TOML file."""
    write_text(
        spark,
        path,
        "".join(
            f"{_quote_toml_string(name)} = {_quote_toml_string(value)}\n"
            for name, value in settings.items()
        ),
    )


def _quote_toml_string(text: str) -> str:
    """Quote ``text`` as a TOML string, using JSON escaping plus an escape for DEL."""
    return json.dumps(text, ensure_ascii=False).replace("\x7f", r"\u007f")
