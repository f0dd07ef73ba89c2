FROM ${classification_periods}
