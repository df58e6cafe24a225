"""Developer and review test accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _blocked(df: DataFrame, accounts: DataFrame, user: str, trip: str):
    a = accounts.select(F.col("user_id").alias("ta_user"), F.col("trip_id").alias("ta_trip")).distinct()
    cond = (df[user] == a["ta_user"]) & (a["ta_trip"].isNull() | (a["ta_trip"] == df[trip]))
    return a, cond


def exclude_test_accounts(df: DataFrame, accounts: DataFrame, user: str = "user_id",
                          trip: str = "trip_id") -> DataFrame:
    """Drop rows of test users: every trip when the account's trip is null,
    else only that trip."""
    a, cond = _blocked(df, accounts, user, trip)
    return df.join(a, cond, "left_anti")


def test_account_rows(df: DataFrame, accounts: DataFrame, user: str = "user_id",
                      trip: str = "trip_id") -> DataFrame:
    """The rows ``exclude_test_accounts`` removes."""
    a, cond = _blocked(df, accounts, user, trip)
    return df.join(a, cond, "left_semi")
