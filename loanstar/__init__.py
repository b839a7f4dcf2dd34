"""loanstar: a Spark-native warehouse for loan portfolios.

Ingests folders of loan, borrower and branch CSV files, cleans and types them, builds a star
schema with hashed surrogate keys and a loan-level mart, cuts time-based datasets for
credit-risk models, and reports on portfolio quality. Every step is a DataFrame
transformation built from Spark's own operators.
"""

__version__ = "0.1.0"
