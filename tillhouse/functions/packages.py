"""Package attributes read from free-text product names such as 'KELMIR 40MG TABLET 10 PCS'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.conventions import INT, TEXT, UNKNOWN_TEXT
from tillhouse.functions.text import coalesce_unknown

# Recognized dosage forms, and the subset that is sold as a single unit.
FORMS = (
    "SOLUTION",
    "TABLET",
    "CAPSULE",
    "INJECTION",
    "CREAM",
    "SUSPENSION",
    "INHALER",
    "NASAL SPRAY",
    "OINTMENT",
    "GEL",
)
SINGLE_UNIT_FORMS = ("CREAM", "SOLUTION", "INHALER", "NASAL SPRAY", "SUSPENSION")

PACKAGE_COLUMNS = {
    "form": TEXT,
    "unit": TEXT,
    "mass": "decimal(7,2)",
    "units_per_package": INT,
}

# Defaults for products whose name has not been parsed.
DEFAULT_PACKAGE_ATTRIBUTES = {
    "form": UNKNOWN_TEXT,
    "unit": UNKNOWN_TEXT,
    "mass": 0,
    "units_per_package": 1,
}

_FORM = "|".join(FORMS)
# A unit must follow a number and end at a word boundary; otherwise the G of GEL would match as grams.
_UNIT = r"(?<=\d) *(?:MG|ML|G)(?![A-Za-z0-9])"
_NUMBER = r"\d+"
_COUNT = r"(?<!\d)\d{1,9}(?=[ PCSG|]*\z)"


def parse_package_attributes(name: Column | str) -> dict[str, Column]:
    """Parse form, unit, mass and units per package from an uppercase name into a `withColumns` mapping.

    Missing attributes default to 'n.a.' for form and unit, -1 for mass, and 1 for units per package.
    """
    form, unit, number, count = (
        F.regexp_substr(name, F.lit(pattern))
        for pattern in (_FORM, _UNIT, _NUMBER, _COUNT)
    )
    mass = F.when(unit.isNotNull(), number).try_cast(PACKAGE_COLUMNS["mass"])
    return {
        "form": coalesce_unknown(form),
        "unit": coalesce_unknown(F.ltrim(unit)),
        "mass": F.coalesce(mass, F.lit(-1).cast(PACKAGE_COLUMNS["mass"])),
        "units_per_package": F.when(form.isin(*SINGLE_UNIT_FORMS), 1).otherwise(
            F.coalesce(count.cast(INT), F.lit(1))
        ),
    }
