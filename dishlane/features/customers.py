"""Cleaning and encoding of customer demographics and account fields."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.features.cohorts import split_cohorts, union_cohorts
from dishlane.functions.numeric import clamp, label_ranges
from dishlane.functions.times import days_until, parse_timestamp
from dishlane.operators.encoding import LabelEncoder
from dishlane.operators.quantiles import exact_quantiles

# Recognised gender spellings, valid ranges, and age groups with their inclusive upper bounds.
GENDERS = {"Male": "Male", "male": "Male", "Female": "Female"}
UNKNOWN_GENDER = "Unknown"
AGE_RANGE = (13, 100)
ACCOUNT_DAYS_RANGE = (0, 3650)
AGE_GROUPS = (
    (25, "Young"),
    (35, "Adult"),
    (45, "Middle"),
    (55, "Senior"),
    (100, "Elder"),
)

CLEAN_COLUMNS = [
    "gender_clean",
    "age",
    "age_clean",
    "age_group",
    "is_verified",
    "is_active",
    "account_age_days",
]
ENCODED_COLUMNS = {"gender_encoded": "gender_clean", "age_group_encoded": "age_group"}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings: the reference year for ages, the as-of date for account ages, and the gender mapping."""

    year: int = 2025
    as_of: str = "2024-10-15"
    genders: dict[str, str] = field(default_factory=GENDERS.copy)

    def gender(self) -> Column:
        cases = [
            F.when(F.col("gender") == raw, normalized)
            for raw, normalized in self.genders.items()
        ]
        return F.coalesce(*cases, F.lit(UNKNOWN_GENDER))

    def age(self) -> Column:
        return self.year - F.col("dob").cast("double")

    def account_days(self) -> Column:
        return days_until(
            parse_timestamp(F.col("created_at")), date.fromisoformat(self.as_of)
        ).cast("double")


@dataclass(frozen=True)
class CustomerCleaner:
    """Cleaning rules with fitted medians for imputing missing values. Also supports streaming DataFrames."""

    rules: CleaningRules
    median_age: float | None
    median_account_days: float | None

    @classmethod
    def fit(
        cls, customers: DataFrame, rules: CleaningRules = CleaningRules()
    ) -> CustomerCleaner:
        """Compute the imputation medians. Ages are clamped first; account ages are clamped only after imputation."""
        ages_df = customers.select(
            clamp(rules.age(), *AGE_RANGE).alias("age"),
            rules.account_days().alias("days"),
        )
        medians = exact_quantiles(ages_df, {"age": [0.5], "days": [0.5]})
        return cls(rules, *medians["age"], *medians["days"])

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add the cleaned columns without dropping any rows."""
        age = F.coalesce(clamp(self.rules.age(), *AGE_RANGE), F.lit(self.median_age))
        account_days = F.coalesce(
            self.rules.account_days(), F.lit(self.median_account_days)
        )
        return customers.withColumns(
            {
                "gender_clean": self.rules.gender(),
                "age": self.rules.age(),
                "age_clean": age,
                "age_group": label_ranges(age, AGE_GROUPS),
                "is_verified": F.coalesce("verified", F.lit(0)),
                "is_active": F.coalesce("status", F.lit(1)),
                "account_age_days": account_days,
            }
        ).withColumn(
            "account_age_days", clamp(F.col("account_age_days"), *ACCOUNT_DAYS_RANGE)
        )


def clean_customers(
    customers: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Clean customers, imputing with medians fitted on the same DataFrame."""
    return CustomerCleaner.fit(customers, rules).transform(customers)


def clean_cohorts(
    train_df: DataFrame, test_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> tuple[DataFrame, DataFrame]:
    """Clean both cohorts with shared medians and return them as separate DataFrames."""
    return split_cohorts(clean_customers(union_cohorts(train_df, test_df), rules))


def fit_category_codes(cleaned_train_df: DataFrame) -> LabelEncoder:
    """Fit a label encoder on the genders and age groups in the train cohort."""
    return LabelEncoder.fit(cleaned_train_df, list(ENCODED_COLUMNS.values()))


def with_category_codes(cleaned_df: DataFrame, encoder: LabelEncoder) -> DataFrame:
    """Add ``gender_encoded`` and ``age_group_encoded``. A label unseen in train fails the job."""
    return cleaned_df.withColumns(
        {
            output_col: encoder.code(input_col)
            for output_col, input_col in ENCODED_COLUMNS.items()
        }
    )
