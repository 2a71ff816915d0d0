"""Match e-mails to students by e-mail address."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    replace,
    when,
)

from notesift.operators.components import connected_components
from notesift.schemas import ADDRESS_COLUMNS
from notesift.skew import MAX_BROADCAST_KEY_BYTES, lookup_join

DOMAIN_ALIASES = {"@my.example.edu": "@example.edu"}


@dataclass(frozen=True)
class StudentRegistry:
    """The student table, its id and address columns, and the e-mail domain aliases."""

    people: DataFrame
    id_column: str = "pidm"
    address_columns: Sequence[str] = ADDRESS_COLUMNS
    aliases: Mapping[str, str] = field(default_factory=DOMAIN_ALIASES.copy)
    stored_directory: DataFrame | None = None
    max_broadcast_bytes: int = MAX_BROADCAST_KEY_BYTES


def normalize_address(address: Column, aliases: Mapping[str, str]) -> Column:
    """Lower-case an address and replace alias domains, without trimming or validating it."""
    address = lower(address)
    for alias, canonical in aliases.items():
        address = replace(address, lit(alias), lit(canonical))
    return address


def explode_addresses(registry: StudentRegistry) -> DataFrame:
    """Return one (address, pidm) row per non-empty address of each student with a non-null id."""
    return (
        registry.people.select(
            col(registry.id_column).cast("bigint").alias("pidm"),
            explode(array(*registry.address_columns)).alias("listed"),
        )
        .filter(col("pidm").isNotNull() & (col("listed") != ""))
        .select(
            normalize_address(col("listed"), registry.aliases).alias("address"), "pidm"
        )
    )


def build_address_directory(registry: StudentRegistry) -> DataFrame:
    """Map each address to one student, choosing the smallest id if the address is shared."""
    if registry.stored_directory is not None:
        return registry.stored_directory
    return (
        explode_addresses(registry).groupBy("address").agg(F.min("pidm").alias("pidm"))
    )


def add_email_counterparty(emails: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Add `address`, the student's normalised address, and `type`, the e-mail's direction."""
    is_incoming = col("incoming") == 1
    student_address = when(is_incoming, col("sender")).otherwise(col("recipient"))
    return emails.withColumns(
        {
            "address": normalize_address(student_address, aliases),
            "type": when(is_incoming, "Email from Student").otherwise(
                "Email to Student"
            ),
        }
    )


def attribute_emails(
    emails: DataFrame, registry: StudentRegistry, keep_unknown: bool = False
) -> DataFrame:
    """Add `address`, `type` and `pidm`. The join yields at most one row per e-mail.

    E-mails with unmatched addresses are dropped, or get a null `pidm` if `keep_unknown` is set.
    """
    return lookup_join(
        add_email_counterparty(emails, registry.aliases),
        build_address_directory(registry),
        ["address"],
        "left" if keep_unknown else "inner",
        spread_by=["id", "created"],
    )


def find_unmatched_addresses(emails: DataFrame, registry: StudentRegistry) -> DataFrame:
    """Return e-mail statistics for addresses that match no student. Nulls are grouped under ''."""
    address_stats = (
        add_email_counterparty(emails, registry.aliases)
        .groupBy(coalesce("address", lit("")).alias("address"))
        .agg(
            count("*").alias("n_emails"),
            count_if(col("incoming") == 1).alias("n_incoming"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
        )
    )
    return address_stats.join(build_address_directory(registry), "address", "left_anti")


def find_shared_addresses(emails: DataFrame, registry: StudentRegistry) -> DataFrame:
    """Return addresses shared by several students, with the assigned `pidm` and e-mail count."""
    shared = (
        explode_addresses(registry)
        .groupBy("address")
        .agg(F.min("pidm").alias("pidm"), count_distinct("pidm").alias("n_people"))
        .filter(col("n_people") > 1)
    )
    email_counts = (
        add_email_counterparty(emails, registry.aliases).groupBy("address").count()
    )
    return shared.join(email_counts, "address", "left").select(
        *shared.columns, coalesce("count", lit(0)).alias("n_emails")
    )


def group_linked_students(registry: StudentRegistry) -> DataFrame:
    """Group students linked by shared addresses, and add each group's smallest id and size."""
    # Linking each student to the address owner needs one edge per student instead of one per pair.
    owners = build_address_directory(registry).withColumnRenamed("pidm", "owner")
    edges = lookup_join(
        explode_addresses(registry), owners, ["address"], spread_by=["pidm"]
    )
    non_root_members = connected_components(edges, "pidm", "owner").toDF(
        "pidm", "group_pidm"
    )
    sizes = non_root_members.groupBy("group_pidm").agg(
        (count("*") + 1).alias("group_size")
    )
    students = (
        registry.people.select(col(registry.id_column).cast("bigint").alias("pidm"))
        .dropna()
        .distinct()
        .join(non_root_members, "pidm", "left")
        .withColumn("group_pidm", coalesce("group_pidm", "pidm"))
    )
    return lookup_join(
        students, sizes, ["group_pidm"], "left", spread_by=["pidm"]
    ).select("pidm", "group_pidm", coalesce("group_size", lit(1)).alias("group_size"))
