"""Five-class gradient-boosted trees, implemented as a loop of DataFrame aggregations.

Spark ML's boosting is binary only, and lacks leaf regularization, leaf count limits and early-stopping patience. Here
each row stores its margins in a column, and one aggregation over all rows updates many trials and folds at once:
``passes`` sums gradients per leaf and selects splits by the second-order gain of Chen and Guestrin (2016), and
``training`` repeats this with early stopping. The same code path is used for all data sizes.

Spark job overhead far exceeds the cost of a tree, so three design choices reduce the number and size of passes:

* Tree growth is pipelined: a tree grows by one depth level per pass while earlier trees are still growing, and its
  leaf values are computed from the gradients of its final pass.
* Boosting rounds run in parallel *lanes* on the same gradients, provided their learning rates sum to at most one
  Newton step. Each has its own samples and trees, and is evaluated separately.
* In each pass, a lane samples one candidate threshold per feature from that feature's quantiles (Geurts et al., 2006).
"""

__all__ = []
