"""Column protection jobs: Fernet encryption of personal data in diner profiles and order notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions import fernet
from plateflow.session import new_run_dir
from plateflow.sources.tables import read_source

DINER_PERSONAL_COLUMNS = ["full_name", "email", "phone", "address"]


def encrypt_diners(diners: DataFrame, key: str, target_dir: str) -> DataFrame:
    """Encrypt the personal columns of diner profiles and write them to ``target_dir``."""
    encrypted = fernet.encrypt_columns(diners, DINER_PERSONAL_COLUMNS, key)
    encrypted.write.mode("overwrite").parquet(target_dir)
    return diners.sparkSession.read.parquet(target_dir)


def encrypt_diner_contacts(spark: SparkSession, source_dir: str, key: str | None = None,
                           target_dir: str | None = None) -> DataFrame:
    """Diner profiles with name, e-mail, phone and address as Fernet tokens, written to a folder.

    Without a ``key`` a fresh one is generated (and is then only usable within this call).
    """
    return encrypt_diners(read_source(spark, source_dir, "diners"),
                          key or fernet.generate_key(),
                          target_dir or new_run_dir(spark, "diners_encrypted"))


def decrypt_diner_contacts(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Round trip: encrypt the diner profiles to a folder, then verify and decrypt them back."""
    key = key or fernet.generate_key()
    encrypted = encrypt_diner_contacts(spark, source_dir, key)
    return fernet.decrypt_columns(encrypted, DINER_PERSONAL_COLUMNS, key)


def encrypt_order_notes(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Landed order rows with the free-text ``notes`` replaced by Fernet tokens."""
    orders = read_source(spark, source_dir, "food_orders")
    return fernet.encrypt_column(orders, "notes", key or fernet.generate_key())


CONTACTS = ("email", "phone")


def store_matchable(people: DataFrame, key: str, match_key: str, target_dir: str) -> DataFrame:
    """Store ``people`` with encrypted e-mail and phone, each beside a value to match it by."""
    for contact in CONTACTS:
        people = fernet.with_match_value(people, contact, f"{contact}_match", match_key)
    fernet.encrypt_columns(people, list(CONTACTS), key).write.parquet(target_dir)
    return people.sparkSession.read.parquet(target_dir)


def match_contacts(profiles: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``customer_id, subscriber_id, contact`` for every contact that two stored tables share.

    Compares match values only; no token is decrypted. A contact with very many holders gives every pair.
    """
    def contacts(people: DataFrame, person: str) -> DataFrame:
        listed = F.array(*[F.struct(F.lit(c).alias("contact"), F.col(f"{c}_match").alias("match")) for c in CONTACTS])
        return people.select(person, F.inline(listed)).where("match is not null").distinct()
    return (contacts(profiles, "customer_id").join(contacts(subscribers, "subscriber_id"), ["contact", "match"])
            .select("customer_id", "subscriber_id", "contact"))
