"""DataFrame -> DataFrame operators of the skill pipeline."""
