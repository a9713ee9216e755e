"""Helpfulness models on Spark ML: encoding, fitting, tuning, explaining, saving and scoring."""
