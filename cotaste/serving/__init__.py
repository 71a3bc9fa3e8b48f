"""User-facing recommendation lists: ranking, explanations, diversification, popularity fallback and publishing."""
