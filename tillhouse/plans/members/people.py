"""Customer and employee member builders. Timestamp ties are broken by the greatest cleaned values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import UNKNOWN_TEXT
from tillhouse.functions.cells import as_date, as_us_date, coalesce_unknown_date
from tillhouse.functions.cleansing import (
    clean_customer_phone,
    clean_employee_phone,
    clean_gender,
    split_name,
)
from tillhouse.operators.identity import find_key_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import deduplicate_by_max
from tillhouse.plans.members.places import with_address_id
from tillhouse.plans.members.resolution import MEMBER_KEY
from tillhouse.sources.scratch import materialize

# Customer attributes that can change between orders.
CONTACT_COLUMNS = ("first_name", "last_name", "phone", "address_src_id")


def _clean_contact_columns(
    first_name_alias: str, last_name_alias: str, phone_alias: str
) -> list[Column]:
    first, last = split_name("customer_name")
    return [
        first.alias(first_name_alias),
        last.alias(last_name_alias),
        clean_customer_phone("customer_phone").alias(phone_alias),
    ]


def get_latest_customers(customers: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each customer. The input must include `address_id`."""
    cleaned = customers.filter("customer_key IS NOT NULL").select(
        F.expr("feed AS origin"),
        F.expr("customer_key AS src_id"),
        "last_seen",
        *_clean_contact_columns(
            "customer_first_name", "customer_last_name", "customer_phone_num"
        ),
        F.expr("lower(customer_email) AS customer_email"),
        F.expr("lower(customer_gender) AS customer_gender"),
        coalesce_unknown_date(as_date("customer_birth_date")).alias(
            "customer_birth_dt"
        ),
        coalesce_unknown_date(as_date("customer_signup_date")).alias("account_reg_dt"),
        F.expr("address_id AS customer_address_id"),
    )
    return deduplicate_by_max(cleaned.fillna(UNKNOWN_TEXT), MEMBER_KEY, ["last_seen"])


def customer_members(
    customers: DataFrame, address_map: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build online customer members with their address ids."""
    return get_latest_customers(with_address_id(customers, address_map, addresses))


def get_latest_contacts(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest cleaned online contact details and `last_seen` per customer key and `group_columns`.

    Rows with a null customer key form their own group.
    """
    keys = [*group_columns, "customer_key"]
    cleaned = (
        lines.groupBy(*keys, "customer_name", "customer_phone", "address_src_id")
        .agg(F.expr("max(event_time) AS last_seen"))
        .select(
            *keys,
            "last_seen",
            *_clean_contact_columns("first_name", "last_name", "phone"),
            "address_src_id",
        )
    )
    return deduplicate_by_max(
        cleaned.fillna(UNKNOWN_TEXT, list(CONTACT_COLUMNS)), keys, ["last_seen"]
    )


def resolve_customer_identities(lines: DataFrame) -> DataFrame:
    """Map each customer key to a person, defined as a connected component of keys linked by shared emails."""
    key_email_counts = materialize(
        lines.filter("customer_key IS NOT NULL")
        .groupBy("customer_key", F.expr("nullif(lower(customer_email), '') AS email"))
        .agg(F.expr("count(*) AS lines"))
    )
    customer_keys = key_email_counts.groupBy("customer_key").agg(
        F.expr("sum(lines) AS lines")
    )
    customer_keys = lookup(
        customer_keys,
        find_key_components(key_email_counts, "customer_key", ["email"]),
        ["customer_key"],
    )
    customer_keys = materialize(
        customer_keys.selectExpr(
            "customer_key", "lines", "coalesce(component, customer_key) AS person"
        )
    )
    persons = customer_keys.groupBy("person").agg(
        F.expr("min(customer_key) AS person_key"),
        F.expr("count(*) AS key_count"),
        F.expr("sum(lines) AS person_lines"),
    )
    return lookup(customer_keys, persons, ["person"]).select(
        "customer_key", "person_key", "key_count", "person_lines"
    )


def employee_members(employees: DataFrame) -> DataFrame:
    """Build employee members from the latest cleaned record for each employee."""
    first, last = split_name("employee_name")
    cleaned = employees.filter("employee_key IS NOT NULL").select(
        F.expr("feed AS origin"),
        F.expr("employee_key AS src_id"),
        "last_seen",
        first.alias("employee_first_name"),
        last.alias("employee_last_name"),
        coalesce_unknown_date(as_us_date("employee_birth_date")).alias(
            "employee_birth_dt"
        ),
        clean_employee_phone("employee_phone").alias("employee_phone_num"),
        clean_gender("employee_gender").alias("employee_gender"),
        F.expr("lower(employee_email) AS employee_email"),
        F.expr("lower(job_title) AS job_title"),
    )
    return deduplicate_by_max(cleaned.fillna(UNKNOWN_TEXT), MEMBER_KEY, ["last_seen"])
