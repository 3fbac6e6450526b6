"""Analysis of the debt collection portfolio by age, debtor and case."""
