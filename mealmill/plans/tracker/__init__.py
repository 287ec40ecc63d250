"""The calorie tracker: profiles, logs and budgets."""
