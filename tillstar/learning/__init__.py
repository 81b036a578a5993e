"""Models trained on the star schema. Predictive models take a cutoff date and train only on sales before it."""
