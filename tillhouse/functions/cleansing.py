"""Cleansing rules that standardise values across both feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import extract_digits, strip, title_case

# Known misspellings of cities and their corrections, applied in this order.
CITY_CORRECTIONS = (
    (r"\s{2,}|-|\r| cty | city ", " "),
    (r" west\z", ""),
    (r" (cty|city|cty cty|co|county|city co|city county|cty county)\z", " city"),
    (r"^s ", "san "),
    (r"^cty ", "city "),
    (r" (prk|pk)\z", " park"),
    (r"new york\z|nyc", "new york city"),
    (r"^w ", "west "),
)

# Straight and curly double quotes.
QUOTES = '"“”'

# Suffixes that do not distinguish one subcategory from another.
SUBCATEGORY_SUFFIXES = r"(-class|class|s)\z"

# Country prefixes in the phone numbers of online customers.
COUNTRY_PREFIXES = r"\+1-|001-"

PHONE_DIGITS = 10
ZIP_DIGITS = 5
GENDERS = ("male", "female")


def clean_city(city: Column | str) -> Column:
    """Correct known misspellings and title-case the city name: 's diego' becomes 'San Diego'."""
    name = F.trim(city)
    for pattern, replacement in CITY_CORRECTIONS:
        name = F.regexp_replace(name, pattern, replacement)
    return title_case(name)


def clean_street(street: Column | str) -> Column:
    """Expand a suffix such as 'str.' or 'strt' to 'street' and convert to upper case."""
    return F.upper(F.regexp_replace(street, r"str\D*\z", "street"))


def clean_zip(postal_code: Column | str) -> Column:
    """Extract the digits of a postal code, returning null if there are more than five."""
    digits = extract_digits(postal_code)
    return F.when(F.length(digits) <= ZIP_DIGITS, digits)


def clean_subcategory(subcategory: Column | str) -> Column:
    """Remove a subcategory's plural or 'class' suffix and convert to title case."""
    return title_case(F.regexp_replace(F.trim(subcategory), SUBCATEGORY_SUFFIXES, ""))


def strip_quotes(name: Column | str) -> Column:
    """Strip leading and trailing double quotes from a name."""
    return strip(name, QUOTES)


def clean_phone(phone: Column | str) -> Column:
    """Return the first ten digits of a phone number, dropping any extension."""
    return F.substring(extract_digits(phone), 1, PHONE_DIGITS)


def clean_customer_phone(phone: Column | str) -> Column:
    """Normalise an online customer's phone number, removing the hyphen-delimited country prefix."""
    return clean_phone(F.regexp_replace(phone, COUNTRY_PREFIXES, ""))


def clean_employee_phone(phone: Column | str) -> Column:
    """Normalise an employee's phone number, stripping leading 0s and 1s as a dialling prefix."""
    return clean_phone(F.ltrim(extract_digits(phone), F.lit("01")))


def clean_gender(gender: Column | str) -> Column:
    """Normalise to 'male' or 'female', returning null for any other value."""
    lowered = F.lower(gender)
    return F.when(lowered.isin(*GENDERS), lowered)


def split_name(full_name: Column | str) -> tuple[Column, Column]:
    """Return the first two space-delimited tokens as title-cased first and last names ('' if missing)."""
    name = title_case(full_name)
    return F.split_part(name, F.lit(" "), F.lit(1)), F.split_part(
        name, F.lit(" "), F.lit(2)
    )
