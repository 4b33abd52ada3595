"""Query plans: each job takes a session and a data folder and returns a DataFrame."""
