"""Store segmentation by brand mix: feature scaling, PCA, k-means and silhouette scoring.

A shelf review needs many models at once: 25 values of k for each of any number of workbooks or states.
MLlib runs a separate series of jobs per model, so this package stores models as DataFrame rows and updates
them all in each pass over the data. Every pass uses all points, without sampling.
"""
