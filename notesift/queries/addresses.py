"""Queries for the student register and e-mail attribution."""

from pyspark.sql import DataFrame, SparkSession

from notesift.inputs import InputTables
from notesift.operators import addresses

# Defines the `listed`, `directory` and `mail` CTEs.
ADDRESS_CTES = """
listed AS (
    SELECT pidm, replace(lower(address), '@my.example.edu', '@example.edu') AS address
    FROM (SELECT pidm, unnest([email_1, email_2, email_3, email_4, email_5, email_6]) AS address
          FROM people)
    WHERE pidm IS NOT NULL AND address <> ''),
directory AS (SELECT address, min(pidm) AS pidm FROM listed GROUP BY address),
mail AS (
    SELECT *,
           replace(lower(if(incoming = 1, sender, recipient)), '@my.example.edu', '@example.edu')
               AS address,
           if(incoming = 1, 'Email from Student', 'Email to Student') AS type
    FROM emails)"""


def explode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every normalised address in the register with the student who lists it."""
    return addresses.explode_addresses(InputTables(spark, data_dir).register())


EXPLODE_ADDRESSES_SQL = f"WITH {ADDRESS_CTES} SELECT address, pidm FROM listed"


def email_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each e-mail's student-side address and direction, including unregistered addresses."""
    emails = InputTables(spark, data_dir).table("emails")
    counterparty_df = addresses.add_email_counterparty(emails, addresses.DOMAIN_ALIASES)
    return counterparty_df.select("id", "created", "address", "type")


EMAIL_COUNTERPARTY_SQL = (
    f"WITH {ADDRESS_CTES} SELECT id, created, address, type FROM mail"
)


def address_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table that maps each normalised address to one student."""
    return addresses.build_address_directory(InputTables(spark, data_dir).register())


ADDRESS_DIRECTORY_SQL = f"WITH {ADDRESS_CTES} SELECT * FROM directory"


def attribute_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each e-mail with a registered address to the student who sent or received it."""
    inputs = InputTables(spark, data_dir)
    attributed_df = addresses.attribute_emails(
        inputs.table("emails"), inputs.register()
    )
    return attributed_df.select("id", "created", "address", "pidm", "type")


ATTRIBUTE_EMAILS_SQL = f"""
WITH {ADDRESS_CTES}
SELECT id, created, address, pidm, type FROM mail JOIN directory USING (address)"""


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses listed by multiple students, whose e-mails may be misattributed."""
    inputs = InputTables(spark, data_dir)
    return addresses.find_shared_addresses(inputs.table("emails"), inputs.register())


SHARED_ADDRESSES_SQL = f"""
WITH {ADDRESS_CTES}
SELECT address, min(pidm) AS pidm, count(DISTINCT pidm) AS n_people,
       (SELECT count(*) FROM mail WHERE mail.address = listed.address) AS n_emails
FROM listed GROUP BY address HAVING n_people > 1"""


def unmatched_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses missing from the register, whose e-mails are dropped during attribution."""
    inputs = InputTables(spark, data_dir)
    return addresses.find_unmatched_addresses(inputs.table("emails"), inputs.register())


UNMATCHED_ADDRESSES_SQL = f"""
WITH {ADDRESS_CTES}
SELECT coalesce(address, '') AS address, count(*) AS n_emails,
       count(*) FILTER (incoming = 1) AS n_incoming,
       min(created) AS first_created, max(created) AS last_created
FROM mail ANTI JOIN directory USING (address) GROUP BY 1"""


def linked_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into connected components, linked transitively by shared addresses."""
    return addresses.group_linked_students(InputTables(spark, data_dir).register())


LINKED_PEOPLE_SQL = f"""
WITH RECURSIVE {ADDRESS_CTES},
owned AS (SELECT listed.pidm AS a, directory.pidm AS b FROM listed JOIN directory USING (address)),
links AS (SELECT DISTINCT unnest([a, b]) AS a, unnest([b, a]) AS b FROM owned),
reached(pidm, start) AS (
    SELECT pidm, pidm FROM people WHERE pidm IS NOT NULL
    UNION SELECT b, start FROM reached JOIN links ON a = pidm WHERE start < b)
SELECT pidm, min(start) AS group_pidm, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached GROUP BY pidm"""
