"""Model inference over article text: a caller-supplied encoder or classifier runs
on executors in Arrow batches, loaded once per Python worker."""
