"""Identity resolution for user accounts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.operators.combine import rows_in_groups
from marginkit.operators.components import connected_components
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, open_tables


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that are transitively linked by a shared email or phone number.

    Emails are trimmed and lowercased (ASCII only); phone numbers are compared on digits only.
    `group_id` is the group's lowest account id. Accounts that share a contact are each linked to
    the lowest id among them, so a contact with n accounts produces n edges instead of n squared.
    """
    accounts = open_tables(spark, source).rows("user_account", "email", "telephone")
    normalized_contacts = F.array(
        F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase),
        F.regexp_replace("telephone", "[^0-9]", ""),
    )
    edges = (
        accounts.select(
            USER, F.posexplode(normalized_contacts).alias("kind", "contact")
        )
        .where("contact != ''")
        .transform(rows_in_groups, ["kind", "contact"], hub=F.min(USER))
        .selectExpr(f"{USER} AS a", "hub AS b")
    )
    groups = (
        connected_components(edges)
        .withColumnRenamed("node", USER)
        .transform(rows_in_groups, ["component"], group_id=F.min(USER))
    )
    return accounts.join(groups, USER, "left").select(
        USER,
        F.coalesce("group_id", USER).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
