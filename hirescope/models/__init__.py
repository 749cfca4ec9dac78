"""Models trained on the journal: salary, profession, closure risk, demand and occupations."""
