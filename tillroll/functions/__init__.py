"""Column expressions shared by every job: text keys, line rules, calendar, money."""
