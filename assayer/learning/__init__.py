"""Models that suggest labels, glossary terms, owners and rules, and detect anomalies."""
