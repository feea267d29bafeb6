"""Load business rules from a TOML file to override the default names, dates and thresholds::

[attendance]
reject_null_status = true

[diagnosis]
region = "zk"
window = { first = 2025-10-01, last = 2027-09-30 }

[retail]
cash_processor = "VAULTCO"
tolerance = 0.50
"""

import tomllib
from dataclasses import dataclass, field, replace
from decimal import Decimal
from pathlib import Path
from typing import Any

from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.staging import ReportingWindow
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.plans.builds import DOMAINS, Domain
from tallywright.retail.policy import RetailPolicy
from tallywright.retail.tables import Retail
from tallywright.sources.raw import RawTables


@dataclass(frozen=True)
class Settings:
    """Per-domain sections of a settings file. Omitted options keep their defaults."""

    attendance: dict[str, Any] = field(default_factory=dict)
    diagnosis: dict[str, Any] = field(default_factory=dict)
    retail: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> "Settings":
        """Load settings from a local TOML file."""
        return cls(
            **tomllib.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
        )

    def attendance_tables(self, raw: RawTables) -> AttendanceTables:
        return AttendanceTables(raw, **self.attendance)

    def diagnosis_tables(self, raw: RawTables) -> DiagnosisTables:
        return DiagnosisTables(
            raw,
            **{
                **self.diagnosis,
                "window": ReportingWindow(**self.diagnosis.get("window", {})),
            }
        )

    def retail_tables(self, raw: RawTables) -> Retail:
        return Retail(raw, RetailPolicy(**self.retail))

    def domain(self, name: str) -> Domain:
        """Return the named domain's build definition with these settings applied."""
        table_factories = {
            "attendance": self.attendance_tables,
            "diagnosis": self.diagnosis_tables,
            "retail": self.retail_tables,
        }
        return replace(DOMAINS[name], tables=table_factories[name])
