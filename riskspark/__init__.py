"""riskspark: credit-risk analytics on Spark DataFrames.

Load and clean loan applications, prepare features, fit penalised logistic
models of the probability of default (PD), score applications in batch or as a
stream, turn scores into decisions and evaluate saved model scores, all as
DataFrame operators that Spark plans, partitions and shuffles.
"""

__version__ = "0.1.0"
