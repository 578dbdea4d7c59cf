"""Models trained on account data: challengers to the rules, and analyses of behaviour the rules do not cover."""
