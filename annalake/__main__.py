from annalake.cli import main

main()
