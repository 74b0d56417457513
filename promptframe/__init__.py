"""promptframe: language-model data work on whole Spark tables and streams.

Every operator takes and returns a DataFrame. Prompts are column expressions,
model calls run in Arrow-batched pandas UDFs on the executors, and
order-dependent state (conversation memory) is kept per key with window
functions, sorted partition folds or Structured Streaming state.
"""

__version__ = "0.1.0"
