"""itinera: Spark jobs for a travel-health cohort study.

Raw questionnaire exports (trip registrations, daily symptom answers,
post-trip follow-ups) are cleaned, joined into a per trip-day panel,
gap-filled under bounded rules and summarised into descriptive tables,
daily series, synthetic-data quality reports and risk models.  Every
operator is a function over Spark DataFrames or Columns.
"""

__version__ = "0.1.0"
