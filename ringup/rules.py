"""Business rules for a reconciliation."""

from dataclasses import dataclass
from typing import Literal, get_args

WindowEnd = Literal["earliest", "latest"]
PosTotalsLevel = Literal["item", "transaction"]
SalesGapMode = Literal["signed", "absolute"]


@dataclass(frozen=True)
class MatchRules:
    """Merchandise filters, search window and thresholds for resolving an order.

    Attributes:
        ignored_items: Export item names that are charges rather than merchandise.
        substitution_types: Fulfilment types that mark a line as substituted.
        short_code_length: Export codes longer than this end in a check digit that the POS omits.
        excluded_product_types: POS product types that are not merchandise.
        excluded_codes: POS codes for bag charges.
        excluded_description_starts: Description prefixes that identify bottle deposits.
        excluded_description_phrases: Phrases that identify fees and bags. Spaces are significant,
            so that "coffee beans" is still merchandise.
        tender_prefixes: Card number prefixes used by the marketplace's shoppers.
        days_before: How many days before delivery an order's POS transaction may occur.
        days_after: How many days after delivery an order's POS transaction may occur.
        window_end: Whether ``days_after`` counts from the export's earliest or latest delivery date.
        store_settle_gap: A quantity gap below this threshold excludes an order from the city pass.
        merged_settle_gap: A quantity gap below this threshold excludes an order from the amount pass.
        pos_totals: Whether an order is compared with the totals of one item of a
            transaction, or with those of the whole transaction.
        sales_gap: Whether the final selection minimises the signed difference of order minus POS
            sales, which favours larger transactions, or the absolute difference.
    """

    ignored_items: tuple[str, ...] = ("Bag Fee",)
    substitution_types: tuple[str, ...] = (
        "Substitution Item",
        "Substitution Item - special request",
    )
    short_code_length: int = 8

    excluded_product_types: tuple[str, ...] = ("Promo",)
    excluded_codes: tuple[str, ...] = ("85249700848", "487")
    excluded_description_starts: tuple[str, ...] = ("CRV",)
    excluded_description_phrases: tuple[str, ...] = (" fee ", " reusable bag ")
    tender_prefixes: tuple[str, ...] = ("5391", "5553")

    days_before: int = 2
    days_after: int = 6
    window_end: WindowEnd = "earliest"

    store_settle_gap: float = 2
    merged_settle_gap: float = 1
    pos_totals: PosTotalsLevel = "item"
    sales_gap: SalesGapMode = "signed"

    def __post_init__(self) -> None:
        for setting, literal_type in (
            ("window_end", WindowEnd),
            ("pos_totals", PosTotalsLevel),
            ("sales_gap", SalesGapMode),
        ):
            if getattr(self, setting) not in get_args(literal_type):
                raise ValueError(
                    f"{setting} must be one of {get_args(literal_type)}, not {getattr(self, setting)!r}"
                )
        if self.days_before < 0 or self.days_after < 0:
            raise ValueError("days_before and days_after must not be negative")


DEFAULT_RULES = MatchRules()
WHOLE_BASKET_RULES = MatchRules(pos_totals="transaction", sales_gap="absolute")
