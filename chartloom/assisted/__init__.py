"""Pipeline stages that use an LLM to refine the rule-based results.

Spark splits the input into prompts of bounded size, each with a rule-based draft of the reply.
Replies are persisted, parsed and validated against the source. The draft is the fallback if no
model is configured, a call fails or a reply is invalid. Each row records its status in ``outcome``.
"""
