"""Models trained on the raw layer. Hiring predictions never use names or contact details."""
