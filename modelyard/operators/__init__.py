"""Building blocks that take DataFrames and return DataFrames or fitted models.

Parallelism:     execution, matrices, blocks, fitting, running
Preprocessing:   lines, images, features, labels, pixel_statistics, selection
Classifiers:     classifier, with forest, tree_learner, exact_tree and forest_reports for trees,
                 and network, network_learner, lbfgs and progress for networks
Evaluation:      scores, metrics, probabilities, ensembles
Clustering:      kmeans, lloyd, centers, fading
Survival:        lifetimes, weibull_fit, concordance
"""
