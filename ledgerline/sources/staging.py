"""Staging: type and rename raw tables, one output row per input row.

Every staged table is one projection: each listed raw column cast to its staged type and, where the staged name
differs, renamed. Nothing is filtered, deduplicated, trimmed or re-cased, and unlisted raw columns are dropped.
Integer ids become their decimal text, so billing ``customer`` and application ``user_id`` share one id space.
Under ANSI mode a value that cannot be cast fails the job instead of becoming NULL.

A spec is written as ``"raw_name>staged_name type"`` for a renamed column and ``"name type"`` otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .raw import read_raw

# Staged column specs, in output order, for the billing, credit, user, content and video tables.
STAGING_SPECS: dict[str, str] = {
    # billing
    "charges_view": (
        "id string, stripe_id string, amount bigint, amount_captured bigint, amount_refunded bigint, "
        "balance_transaction string, captured boolean, currency string, customer string, description string, "
        "disputed boolean, paid boolean, refunded boolean, status string, payment_intent string, "
        "payment_method string, payment_method_details string, failure_balance_transaction string, "
        "failure_code string, failure_message string, invoice string, outcome_network_status string, "
        "outcome_risk_level string, receipt_url string, livemode boolean, created timestamp, "
        "received_at timestamp, updated_at timestamp"
    ),
    "coupons": (
        "id string, stripe_id string, object string, amount_off bigint, percent_off double, currency string, "
        "duration string, duration_in_months bigint, max_redemptions bigint, times_redeemed bigint, "
        "valid boolean, name string, metadata_ string, livemode boolean, raw_data string, created timestamp, "
        "redeem_by timestamp, received_at timestamp, updated_at timestamp"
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
    "payment_intents_view": (
        "id string, stripe_id string, object string, amount bigint, amount_capturable bigint, "
        "amount_received bigint, application_fee_amount bigint, capture_method string, "
        "confirmation_method string, payment_method string, application string, customer string, "
        "invoice string, latest_charge string, currency string, description string, status string, "
        "livemode boolean, metadata_ string, canceled_at timestamp, created timestamp, received_at timestamp, "
        "updated_at timestamp"
    ),
    "plans": (
        "id string, stripe_id string, object string, active boolean, billing_scheme string, usage_type string, "
        "aggregate_usage string, amount bigint, amount_decimal string, currency string, interval string, "
        "interval_count bigint, trial_period_days bigint, tiers_mode string, transform_usage string, "
        "nickname string, product string, livemode boolean, metadata_ string, raw_data string, created timestamp, "
        "received_at timestamp, updated_at timestamp"
    ),
    "prices": (
        "id string, stripe_id string, object string, active boolean, billing_scheme string, type string, "
        "unit_amount bigint, unit_amount_decimal string, custom_unit_amount string, currency string, "
        "recurring_aggregate_usage string, recurring_interval string, recurring_interval_count bigint, "
        "recurring_trial_period_days bigint, recurring_usage_type string, tiers_mode string, "
        "transform_quantity string, tax_behavior string, product string, lookup_key string, nickname string, "
        "livemode boolean, metadata_ string, raw_data string, created timestamp, received_at timestamp, "
        "updated_at timestamp"
    ),
    "products": (
        "id string, stripe_id string, object string, active boolean, type string, name string, "
        "description string, statement_descriptor string, unit_label string, attributes string, "
        "features string, default_price string, images string, url string, shippable boolean, "
        "package_dimensions string, tax_code string, livemode boolean, metadata_ string, raw_data string, "
        "created timestamp, received_at timestamp, updated_at timestamp"
    ),
    "refunds": (
        "id string, stripe_id string, object string, amount bigint, currency string, "
        "balance_transaction string, charge string, payment_intent string, source_transfer_reversal string, "
        "transfer_reversal string, reason string, status string, receipt_number string, metadata_ string, "
        "raw_data string, created timestamp, received_at timestamp, updated_at timestamp"
    ),
    "subscriptions": (
        "id string, stripe_id string, customer string, product string, quantity bigint, currency string, "
        "description string, status string, collection_method string, interval string, items_data string, "
        "plan_data string, cancellation_details string, livemode boolean, metadata_ string, raw_data string, "
        "created timestamp, start_date timestamp, current_period_start timestamp, current_period_end timestamp, "
        "trial_start timestamp, trial_end timestamp, cancel_at timestamp, canceled_at timestamp, "
        "received_at timestamp, updated_at timestamp"
    ),
    # credits
    "credit_events": (
        "id>credit_event_id string, name>credit_event_name string, type>event_type string, "
        "calculation_type string, value double, min_amount double, created_at>created_at_ts timestamp, "
        "updated_at>updated_at_ts timestamp"
    ),
    "credit_histories": (
        "id>credit_history_id string, user_id string, credit_events_id>credit_event_id string, "
        "creditable_type string, creditable_id string, description string, label string, "
        "calculative_index bigint, event_value string, amount double, previous_amount double, "
        "event_type>credit_history_event_type string, meta>meta_data string, created_at>created_at_ts timestamp, "
        "updated_at>updated_at_ts timestamp"
    ),
    # user management
    "industries": (
        "id>industry_id string, name>industry_name string, slug>industry_slug string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "industry_user": (
        "id>industry_user_id string, user_id string, industry_id string, created_at>created_at_ts timestamp, "
        "updated_at>updated_at_ts timestamp"
    ),
    "social_accounts": (
        "id>social_account_id string, user_id string, provider>provider_name string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "social_channels": (
        "id>social_channel_id string, social_account_id string, type>channel_type string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "trackers": (
        "id>tracker_id string, user_id string, trackable_type string, trackable_id string, "
        "name>tracker_name string, count>current_count bigint, limit>tracker_limit bigint, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "user_feedback": (
        "id>user_feedback_id string, user_id string, reason string, details>details_text string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "users": (
        "id>user_id string, plan_id string, provider>account_provider string, registration_code string, "
        "promo_code string, user_type string, remaining_credit_amount bigint, monthly_credit_amount bigint, "
        "extra_credits bigint, created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    # content
    "answers": (
        "id>answer_id string, user_id string, question_id string, body>answer_body string, "
        "type>answer_type string, created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "bookmarks": (
        "id>bookmark_id string, user_id string, model_type>bookmarked_model_type string, "
        "model_id>bookmarked_model_id string, created_at>created_at_ts timestamp, "
        "updated_at>updated_at_ts timestamp"
    ),
    "ideas": (
        "id>idea_id string, keyword_id string, title>idea_title string, slug>idea_slug string, "
        "type>idea_type string, trend>trend_status string, country>country_code string, "
        "currency>currency_code string, locale string, volume>search_volume bigint, cpc>cost_per_click double, "
        "competition>competition_score double, competition_label string, total_results bigint, "
        "public>is_public boolean, trends>trends_json string, valid_until>valid_until_ts timestamp, "
        "deleted_at>deleted_at_ts timestamp, created_at>created_at_ts timestamp, "
        "updated_at>updated_at_ts timestamp"
    ),
    "keyword_user": (
        "id>keyword_user_id string, user_id string, keyword_id string, audience>audience_json string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "keywords": (
        "id>keyword_id string, name>keyword_name string, slug>keyword_slug string, network string, "
        "source string, created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "metadata": (
        "id>metadata_id string, type>metadata_type string, provider>provider_name string, "
        "key>metadata_key string, values>values_json string, created_at>created_at_ts timestamp, "
        "updated_at>updated_at_ts timestamp"
    ),
    "questions": (
        "id>question_id string, survey_id string, title>question_title string, slug>question_slug string, "
        "type>question_type string, placeholder string, selected>preselected_answer string, is_active boolean, "
        "options>options_json string, rules>rules_json string, metadata>metadata_json string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "related_topics": (
        "id>related_topic_id string, user_id string, title>topic_title string, language>language_code string, "
        "type>topic_type string, provider string, ideas>ideas_json string, metadata>metadata_json string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "surveys": (
        "id>survey_id string, name>survey_name string, slug>survey_slug string, description string, "
        "is_active boolean, created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "taggables": (
        "id>taggable_record_id string, tag_id string, taggable_type string, taggable_id string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "tags": (
        "id>tag_id string, user_id string, name>tag_name string, slug>tag_slug string, color>color_hex string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    "templates": (
        "id>template_id string, user_id string, name>template_name string, slug>template_slug string, "
        "description string, type>template_type string, is_active boolean, metadata>metadata_json string, "
        "created_at>created_at_ts timestamp, updated_at>updated_at_ts timestamp"
    ),
    # videos
    "avatars": (
        "id string, user_id string, provider_id string, is_active boolean, created_at timestamp, "
        "updated_at timestamp, metadata string, name string, gender string, race string, preview_url string, "
        "provider string, type string"
    ),
    "captions": (
        "id string, user_id string, model_id string, created_at timestamp, updated_at timestamp, content string, "
        "model_type string, provider string"
    ),
    "facelesses": (
        "id string, user_id string, video_id string, voice_id string, background_id string, music_id string, "
        "watermark_id string, estimated_duration bigint, is_transcribed boolean, created_at timestamp, "
        "updated_at timestamp, options string, script string, type string, genre string"
    ),
    "footages": (
        "id string, user_id string, video_id string, preference string, created_at timestamp, "
        "updated_at timestamp"
    ),
    "real_clones": (
        "id string, user_id string, footage_id string, voice_id string, avatar_id string, retries bigint, "
        "synced_at timestamp, created_at timestamp, updated_at timestamp, background string, provider string, "
        "script string, status string"
    ),
    "video_assets": (
        "id string, model_type string, model_id string, asset_id string, order>order_sequence bigint, "
        "active boolean, created_at timestamp, updated_at timestamp"
    ),
    "videos": (
        "id string, user_id string, idea_id string, scheduler_id string, title string, provider string, "
        "type string, status string, metadata string, exports string, synced_at timestamp, "
        "created_at timestamp, updated_at timestamp"
    ),
}

# Groups of staged tables published together.
BILLING_CATALOG = ("coupons", "payment_intents_view", "prices", "products", "refunds")
USER_TABLES = ("users", "industries", "industry_user", "social_accounts", "social_channels", "trackers",
               "user_feedback")
CONTENT_TABLES = ("ideas", "keywords", "keyword_user", "surveys", "questions", "answers", "tags", "taggables",
                  "bookmarks", "templates", "related_topics", "metadata")
VIDEO_ASSET_TABLES = ("avatars", "footages", "video_assets")
MART_INPUTS = ("charges_view", "subscriptions", "plans", "customers_view", "invoices_view", "credit_events",
               "credit_histories", "videos", "facelesses", "real_clones", "captions")


@dataclass(frozen=True)
class StagedColumn:
    raw: str
    name: str
    type: str


def parse_spec(spec: str) -> list[StagedColumn]:
    """Parse ``"raw>staged type, name type, ..."`` into column specs."""
    columns = []
    for item in spec.split(","):
        field, type_name = item.strip().rsplit(" ", 1)
        raw, _, staged = field.partition(">")
        columns.append(StagedColumn(raw=raw, name=staged or raw, type=type_name))
    return columns


def staged_columns(name: str) -> list[StagedColumn]:
    return parse_spec(STAGING_SPECS[name])


def staged_ddl(name: str) -> str:
    """The staged schema of a table as a Spark DDL string."""
    return ", ".join(f"`{c.name}` {c.type}" for c in staged_columns(name))


def stage_columns(name: str) -> list[Column]:
    return [F.col(f"`{c.raw}`").cast(c.type).alias(c.name) for c in staged_columns(name)]


def stage(raw: DataFrame, name: str) -> DataFrame:
    """Type one raw table into its staged schema: a pure projection, so row count and order are kept."""
    return raw.select(*stage_columns(name))


def read_staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table and stage it."""
    return stage(read_raw(spark, source_dir, name), name)


class StagedTables:
    """Lazy access to the staged tables of one source folder: ``staged.charges_view``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_staged(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
