"""Raw tables as the warehouse receives them, with their declared schemas.

Reading with a declared schema (instead of inferring one) keeps a job's input types fixed whatever a given file
carries, lets Parquet prune columns and push filters, and makes a missing column fail loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared raw schemas of the billing tables (synced from the payment provider) and the application tables.
RAW_SCHEMAS: dict[str, str] = {
    "plans": (
        "id string, stripe_id string, object string, active boolean, billing_scheme string, usage_type string, "
        "aggregate_usage string, amount bigint, amount_decimal string, currency string, interval string, "
        "interval_count bigint, trial_period_days bigint, tiers_mode string, transform_usage string, "
        "nickname string, product string, livemode boolean, metadata_ string, raw_data string, created timestamp, "
        "received_at timestamp, updated_at timestamp"
    ),
    "subscriptions": (
        "id string, stripe_id string, customer string, product string, quantity bigint, currency string, "
        "description string, status string, collection_method string, interval string, items_data string, "
        "plan_data string, cancellation_details string, livemode boolean, metadata_ string, raw_data string, "
        "created timestamp, start_date timestamp, current_period_start timestamp, current_period_end timestamp, "
        "trial_start timestamp, trial_end timestamp, cancel_at timestamp, canceled_at timestamp, "
        "received_at timestamp, updated_at timestamp"
    ),
    "charges_view": (
        "id string, stripe_id string, amount bigint, amount_captured bigint, amount_refunded bigint, "
        "balance_transaction string, captured boolean, currency string, customer string, description string, "
        "disputed boolean, paid boolean, refunded boolean, status string, payment_intent string, "
        "payment_method string, payment_method_details string, failure_balance_transaction string, "
        "failure_code string, failure_message string, invoice string, outcome_network_status string, "
        "outcome_risk_level string, receipt_url string, livemode boolean, created timestamp, "
        "received_at timestamp, updated_at timestamp"
    ),
    "customers_view": (
        "id string, stripe_id string, object string, balance bigint, currency string, default_source string, "
        "delinquent boolean, description string, discount string, invoice_prefix string, invoice_settings string, "
        "next_invoice_sequence bigint, preferred_locales string, shipping string, tax_exempt string, "
        "livemode boolean, created timestamp, received_at timestamp, updated_at timestamp"
    ),
    "invoices_view": (
        "id string, stripe_id string, object string, account_country string, account_name string, "
        "amount_due bigint, amount_paid bigint, amount_remaining bigint, amount_shipping bigint, subtotal bigint, "
        "subtotal_excluding_tax bigint, tax bigint, total bigint, total_excluding_tax bigint, "
        "total_tax_amounts string, post_payment_credit_notes_amount bigint, "
        "pre_payment_credit_notes_amount bigint, attempt_count bigint, auto_advance boolean, automatic_tax string, "
        "billing_reason string, collection_method string, customer string, customer_tax_exempt string, "
        "customer_tax_ids string, default_tax_rates string, description string, ending_balance bigint, "
        "lines_data string, currency string, livemode boolean, metadata_ string, status string, created timestamp, "
        "due_date timestamp, effective_at timestamp, next_payment_attempt timestamp, period_end timestamp, "
        "period_start timestamp, received_at timestamp, updated_at timestamp"
    ),
    "credit_events": (
        "id bigint, name string, type string, calculation_type string, value double, min_amount double, "
        "created_at timestamp, updated_at timestamp"
    ),
    "credit_histories": (
        "id bigint, user_id bigint, credit_events_id bigint, creditable_type string, creditable_id string, "
        "description string, label string, calculative_index bigint, event_value string, amount double, "
        "previous_amount double, event_type string, meta string, created_at timestamp, updated_at timestamp"
    ),
    "videos": (
        "id bigint, user_id bigint, idea_id bigint, scheduler_id bigint, title string, provider string, "
        "type string, status string, metadata string, exports string, synced_at timestamp, created_at timestamp, "
        "updated_at timestamp"
    ),
    "facelesses": (
        "id bigint, user_id bigint, video_id bigint, voice_id bigint, background_id bigint, music_id bigint, "
        "watermark_id bigint, estimated_duration bigint, is_transcribed boolean, created_at timestamp, "
        "updated_at timestamp, options string, script string, type string, genre string"
    ),
    "real_clones": (
        "id bigint, user_id bigint, footage_id bigint, voice_id bigint, avatar_id bigint, retries bigint, "
        "synced_at timestamp, created_at timestamp, updated_at timestamp, background string, provider string, "
        "script string, status string"
    ),
    "captions": (
        "id bigint, user_id bigint, model_id string, created_at timestamp, updated_at timestamp, content string, "
        "model_type string, provider string"
    ),
    "coupons": (
        "id string, stripe_id string, object string, amount_off bigint, percent_off double, currency string, duration "
        "string, duration_in_months bigint, max_redemptions bigint, times_redeemed bigint, valid boolean, name "
        "string, metadata_ string, livemode boolean, raw_data string, created timestamp, redeem_by timestamp, "
        "received_at timestamp, updated_at timestamp"
    ),
    "refunds": (
        "id string, stripe_id string, object string, amount bigint, currency string, balance_transaction string, "
        "charge string, payment_intent string, source_transfer_reversal string, transfer_reversal string, reason "
        "string, status string, receipt_number string, metadata_ string, raw_data string, created timestamp, "
        "received_at timestamp, updated_at timestamp"
    ),
    "users": (
        "id bigint, plan_id string, provider string, registration_code string, promo_code string, user_type string, "
        "remaining_credit_amount bigint, monthly_credit_amount bigint, extra_credits bigint, created_at timestamp, "
        "updated_at timestamp"
    ),
    "social_accounts": (
        "id bigint, user_id bigint, provider string, created_at timestamp, updated_at timestamp"
    ),
    "ideas": (
        "id bigint, keyword_id bigint, title string, slug string, type string, trend string, country string, currency "
        "string, locale string, volume bigint, cpc double, competition double, competition_label string, "
        "total_results bigint, public boolean, trends string, valid_until timestamp, deleted_at timestamp, created_at "
        "timestamp, updated_at timestamp"
    ),
}


def raw_schema(name: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(source_dir: str, name: str) -> str:
    """Location of one raw table under a source folder (one Parquet file or folder per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table. Tables without a declared schema are read with the schema their files carry."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(raw_schema(name))
    return reader.parquet(table_path(source_dir, name))


class RawTables:
    """Lazy access to the raw tables of one source folder: ``raw.charges_view``, ``raw["plans"]``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
