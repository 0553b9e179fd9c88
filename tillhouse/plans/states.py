"""US state reference data used to conform addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.conventions import ID, TEXT
from tillhouse.sources.literals import create_literal_df

# The fifty states in alphabetical order; a state's id is its 1-based position in this list.
STATES = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
)

# Abbreviations known to appear in the feeds.
STATE_ABBREVIATIONS = {
    "ca": "California",
    "fl": "Florida",
    "il": "Illinois",
    "n.y": "New York",
}


def build_state_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table from each accepted lowercase `spelling` to its state id and name."""
    name_by_spelling = {name.lower(): name for name in STATES} | STATE_ABBREVIATIONS
    rows = [
        {"spelling": spelling, "state_id": STATES.index(name) + 1, "state_name": name}
        for spelling, name in name_by_spelling.items()
    ]
    return create_literal_df(
        spark, rows, {"spelling": TEXT, "state_id": ID, "state_name": TEXT}
    )


def filter_known_states(df: DataFrame, state_column: str) -> DataFrame:
    """Keep rows whose `state_column` matches a known state, ignoring case, and add `state_id` and `state_name`."""
    state_lookup = F.broadcast(build_state_lookup(df.sparkSession))
    return df.join(state_lookup, F.lower(state_column) == F.col("spelling")).drop(
        "spelling"
    )
