"""Configurable business rules for retail reconciliation."""

from dataclasses import dataclass
from decimal import Decimal

RETAIL = "Retail"
CAFE = "Café"
AUTO_CENTER = "Auto Center"
DEPARTMENTS = (RETAIL, CAFE, AUTO_CENTER)

# Fallback processor for bank lines whose memo matches no known processor.
OTHER = "OTHER"


@dataclass(frozen=True)
class RetailPolicy:
    """Processor names, thresholds and cost estimates. Amounts are in the currency of the source extracts."""

    # Processors for register and auto center cards, café cards, and cash. Bank memos start with these names.
    store_card_processor: str = "ZELVOPAY"
    cafe_card_processor: str = "MIRETAB"
    cash_processor: str = "ORVAULT"

    # Maximum absolute difference at which two amounts are considered equal.
    tolerance: Decimal = Decimal("1.00")
    # A card deposit that takes more calendar days than this is late.
    late_after_days: int = 6

    # A shortfall is fee-like if the implied fee rate exceeds the contract rate by a value in this range. It is
    # reported as a fee overcharge when at least fee_pattern_batches such batches fall within fee_pattern_days of it.
    fee_excess: tuple[Decimal, Decimal] = (Decimal("0.003"), Decimal("0.008"))
    fee_pattern_batches: int = 3
    fee_pattern_days: int = 7

    # Estimated cost as a share of revenue, for lines that have no unit cost.
    retail_cost_share: Decimal = Decimal("0.80")
    part_cost_share: Decimal = Decimal("0.78")
    labor_cost_share: Decimal = Decimal("0.45")

    # Minimum exception amounts for medium and high severity.
    medium_amount: Decimal = Decimal("100")
    high_amount: Decimal = Decimal("500")

    # Ledger source codes that identify manual journal entries.
    manual_sources: tuple[str, ...] = ("BYHAND", "MANUAL")

    @property
    def card_processors(self) -> tuple[str, ...]:
        return self.store_card_processor, self.cafe_card_processor

    @property
    def processors(self) -> tuple[str, ...]:
        return *self.card_processors, self.cash_processor
