"""Column expressions for the sales fact measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.conventions import ID, INT, MEASURE, TOTAL

MEASURE_COLUMNS = {
    "unit_cost": MEASURE,
    "regular_unit_price": MEASURE,
    "discounted_unit_price": MEASURE,
    "quantity": INT,
    "extended_cost": MEASURE,
    "discount_amount": MEASURE,
    "sales_amount": MEASURE,
    "profit": MEASURE,
}


def effective_discount(discount: Column) -> Column:
    """Return the discount percentage, or 0 if it is unknown or outside 0 to 100."""
    return F.when(discount.between(0, 100), discount).otherwise(0)


def compute_sale_measures(
    unit_cost: Column, quantity: Column, amount: Column, discount: Column
) -> dict[str, Column]:
    """Compute the eight measures of a sale, where `amount` is the total paid after `discount` percent off.

    A discount that is unknown or outside 0 to 100 is treated as 0. Each measure uses at most one
    decimal division, so it is rounded to cents from its exact value. Null amounts stay null, since
    0 would mean "free". Division by zero (zero quantity, or a 100% discount) also yields null.
    """
    percent_off = effective_discount(discount)
    percent_paid = 100 - percent_off
    # Decimal division is slow, so skip it where a quantity of 1 or a zero discount makes it unnecessary.
    discounted_unit_price = F.when(quantity == 1, amount.cast(MEASURE)).otherwise(
        F.try_divide(amount, quantity).cast(MEASURE)
    )
    regular_unit_price = F.try_divide(
        amount * 100, quantity.cast(ID) * percent_paid
    ).cast(MEASURE)
    measures = {
        "unit_cost": unit_cost,
        "regular_unit_price": F.when(percent_off == 0, discounted_unit_price).otherwise(
            regular_unit_price
        ),
        "discounted_unit_price": discounted_unit_price,
        "quantity": quantity,
        "extended_cost": unit_cost * quantity,
        "discount_amount": F.try_divide(amount * percent_off, percent_paid),
        "sales_amount": amount,
        "profit": amount - unit_cost * quantity,
    }
    return {name: value.cast(MEASURE_COLUMNS[name]) for name, value in measures.items()}


def sum_money_columns(*columns: str) -> list[Column]:
    """Sum each monetary column, keeping its name and casting to a decimal wide enough to avoid overflow."""
    return [F.sum(name).cast(TOTAL).alias(name) for name in columns]
