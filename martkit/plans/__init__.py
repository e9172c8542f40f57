"""Query plans: each job reads its tables, builds a DataFrame plan and writes what it must."""
